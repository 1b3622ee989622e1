"""Test every query that has a SQL equivalent against DuckDB."""

import pytest

from gaugeline.catalogue import QUERIES
from gaugeline.plain_sql import plain_sql
from tests.support.compare import assert_matches_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if plain_sql(query)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_data, name):
    assert_matches_sql(QUERIES[name](spark, sample_data), QUERIES[name], sample_data)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_non_default_config(
    spark, settings, no_broadcasts, awkward_data, name
):
    settings(
        {
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    result_df = QUERIES[name](spark, awkward_data)
    assert_matches_sql(result_df, QUERIES[name], awkward_data)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(spark, settings, empty_data, name):
    settings({"spark.sql.shuffle.partitions": "1"})
    assert QUERIES[name](spark, empty_data).collect() == []
