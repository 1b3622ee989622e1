"""Climate normals, extremes, rankings and moving averages. Each transform takes the output of `plausible_days`."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeline.functions.metrics import RAIN_DAY_MM
from gaugeline.operators.series import plausible_days, trailing_total
from gaugeline.schemas import METRICS
from gaugeline.sources.datasets import read_archive

# Minimum days of data for a month or year to be comparable with others.
FULL_MONTH_DAYS = 20
FULL_YEAR_DAYS = 300

# Round means to this many decimals when ranking, so floating-point summation order cannot affect ranks.
_TIE_DECIMALS = 6


def compare_with_normals(
    daily_df: DataFrame, min_days: int = FULL_MONTH_DAYS
) -> DataFrame:
    """Compare each full month's means with their average across years for that location and calendar month."""
    monthly_means = (
        daily_df.groupBy(
            "location", F.year("day").alias("year"), F.month("day").alias("month")
        )
        .agg(
            F.count("*").alias("days"),
            F.expr("avg((min_temp + max_temp) / 2)").alias("avg_temp"),
            F.avg("rainfall").alias("avg_rainfall"),
        )
        .filter(F.col("days") >= min_days)
    )
    month_window = Window.partitionBy("location", "month")
    return monthly_means.withColumns(
        {
            "normal_temp": F.avg("avg_temp").over(month_window),
            "normal_rainfall": F.avg("avg_rainfall").over(month_window),
            "years": F.count("*").over(month_window),
        }
    ).withColumn("temp_anomaly", F.expr("avg_temp - normal_temp"))


def find_extremes(daily_df: DataFrame) -> DataFrame:
    """Return extreme values, their earliest dates, and frost and rain day counts per year and location."""
    return daily_df.groupBy(F.year("day").alias("year"), "location").agg(
        F.count("*").alias("days"),
        F.max("max_temp").alias("highest_temp"),
        F.expr("min_by(day, struct(-max_temp, day))").alias("hottest_day"),
        F.min("min_temp").alias("lowest_temp"),
        F.expr("min_by(day, struct(min_temp, day))").alias("coldest_day"),
        F.max("rainfall").alias("highest_rainfall"),
        F.expr("min_by(day, struct(-rainfall, day))").alias("wettest_day"),
        F.count_if(F.col("min_temp") < 0).alias("frost_days"),
        F.count_if(F.col("rainfall") >= RAIN_DAY_MM).alias("rain_days"),
    )


def rank_locations(
    daily_df: DataFrame, top_n: int = 10, min_days: int = FULL_YEAR_DAYS
) -> DataFrame:
    """Return each year's `top_n` warmest, coldest and wettest locations, breaking ties by ascending name.

    Spark applies the limit in every task before the shuffle, so no task sorts a whole year.
    """
    candidates = (
        daily_df.groupBy(F.year("day").alias("year"), "location")
        .agg(
            F.count("*").alias("days"),
            F.avg("max_temp").alias("warmest"),
            F.avg("min_temp").alias("coldest"),
            F.avg("rainfall").alias("wettest"),
        )
        .filter(F.col("days") >= min_days)
        .unpivot(
            ["year", "location"], ["warmest", "coldest", "wettest"], "category", "value"
        )
    )
    sort_key = F.expr(
        f"round(if(category = 'coldest', value, -value), {_TIE_DECIMALS})"
    )
    rank = F.row_number().over(
        Window.partitionBy("year", "category").orderBy(sort_key, "location")
    )
    ranked = candidates.select(
        "year", "category", rank.alias("place"), "location", "value"
    )
    return ranked.filter(F.col("place") <= top_n)


def compute_moving_averages(daily_df: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute trailing means over `window_days` calendar days. Missing days are excluded, not treated as zero."""
    count = trailing_total("count(*)", window_days)
    means = [
        (trailing_total(f"sum({metric})", window_days) / count).alias(f"avg_{metric}")
        for metric in METRICS
    ]
    return daily_df.select("location", "day", count.alias("days"), *means)


def monthly_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's monthly means with its long-term normal for that calendar month.

    Months with fewer than 20 plausible days are excluded. `years` is the number of monthly means in the normal.
    """
    return compare_with_normals(plausible_days(read_archive(spark, data_dir)))


def yearly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's hottest, coldest and wettest day per year, with frost and rain day counts."""
    return find_extremes(plausible_days(read_archive(spark, data_dir)))


def top_locations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's ten warmest, coldest and wettest locations.

    They are ranked by mean maximum, mean minimum and mean rainfall respectively. A location needs 300 plausible
    days in the year to avoid seasonal bias, such as from reporting only in summer.
    """
    return rank_locations(plausible_days(read_archive(spark, data_dir)))


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's daily series, smoothed with trailing 30-day means.

    The window is 30 calendar days, not 30 rows; `days` is the number of plausible days in it.
    """
    return compute_moving_averages(plausible_days(read_archive(spark, data_dir)))
