"""Registry of all `(spark, data_dir)` queries, by category and by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gaugeline.plans.climate import distributions, spells, summaries
from gaugeline.plans.means import archive as archive_means
from gaugeline.plans.means import cleaned, clipped, eras, incremental, restated
from gaugeline.plans.means import publish as publish_means
from gaugeline.plans.models import clusters, forecast, impute, network, rain, seasons
from gaugeline.plans.readings import gaps, history, merge, repairs, spelling, validation
from gaugeline.plans.spatial import (
    districts,
    homogenise,
    map_grid,
    register,
    storms,
    suspects,
)
from gaugeline.plans.text import extra_fields, file_quality, scan
from gaugeline.plans.topics import contents, messages, publish, reconcile, repair
from gaugeline.plans.upkeep import cells, deduplicate, documents, regions
from gaugeline.streaming import (
    archive,
    conditions,
    ingest,
    means,
    monitoring,
    rain_windows,
    repeats,
    strict,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES_BY_CATEGORY: dict[str, tuple[Query, ...]] = {
    "Yearly means": (
        publish_means.yearly_means_to_keyed_table,
        publish_means.yearly_means_to_documents,
        publish_means.yearly_means_to_both_stores,
        incremental.yearly_means_incremental,
        archive_means.yearly_means,
        archive_means.complete_case_bias,
        archive_means.means_by_level,
        restated.yearly_means_restated,
        clipped.clipped_yearly_means,
        cleaned.yearly_means_cleaned,
        eras.yearly_means_all_eras,
    ),
    "Text folder": (
        scan.delimited_text_scan,
        scan.text_to_year_partitions,
        extra_fields.extra_fields_by_header,
        file_quality.file_quality_report,
    ),
    "Topics": (
        publish.publish_files_to_topic,
        publish.publish_keyed_by_location,
        publish.files_to_topic_to_keyed_table,
        contents.topic_read_from_beginning,
        contents.topic_message_counts,
        contents.topic_offset_gaps,
        messages.parse_messages,
        messages.topic_arrival_delay,
        messages.date_key_overwrite_loss,
        repair.quarantine_repair,
        reconcile.files_topic_reconcile,
        reconcile.yearly_means_files_and_topic,
    ),
    "Streams": (
        ingest.stream_ingest_by_date,
        ingest.stream_ingest_resumable,
        strict.stream_ingest_strict,
        ingest.stream_ingest_progress,
        archive.stream_archive_to_folder,
        repeats.stream_drop_repeats,
        means.stream_yearly_means,
        means.stream_corrected_monthly_means,
        conditions.stream_current_conditions,
        conditions.stream_record_alerts,
        monitoring.stream_daily_health,
        monitoring.stream_reporting_sessions,
        rain_windows.stream_district_rain_windows,
    ),
    "Stores and indexes": (
        cells.records_to_store_cells,
        cells.yearly_means_to_store_cells,
        regions.store_split_points,
        cells.store_cells_to_rows,
        cells.store_rekey_by_date_location,
        documents.orders_to_documents,
        documents.index_upsert_by_id,
        deduplicate.index_deduplicate,
    ),
    "Care of the archive": (
        validation.reading_validation,
        repairs.reading_repairs,
        merge.readings_merge,
        history.reading_version_history,
        spelling.location_spelling_variants,
        gaps.reporting_gaps,
        gaps.gap_interpolation,
    ),
    "Climate statistics": (
        summaries.monthly_normals,
        summaries.yearly_extremes,
        summaries.top_locations_by_year,
        summaries.rolling_means,
        spells.dry_spells,
        spells.heatwaves,
        distributions.temperature_histogram,
        distributions.approx_yearly_quantiles,
        distributions.approx_coverage_counts,
    ),
    "Stations on the map": (
        register.station_register_audit,
        districts.district_yearly_means,
        map_grid.map_grid_documents,
        suspects.neighbour_check,
        storms.regional_rain_events,
        homogenise.homogenise_series,
        homogenise.instrument_moves,
    ),
    "Models": (
        seasons.seasonal_trend_fit,
        network.network_yearly_series,
        clusters.climate_clusters,
        rain.rain_tomorrow_model,
        forecast.max_temp_forecast,
        impute.impute_missing_min_temp,
    ),
}

QUERIES: dict[str, Query] = {
    query.__name__: query
    for queries in QUERIES_BY_CATEGORY.values()
    for query in queries
}
