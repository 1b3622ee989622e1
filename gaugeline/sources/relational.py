"""Read relational tables over JDBC."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None,
    num_connections: int,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read all rows and columns of `table` over `num_connections` parallel connections.

    The bounds of `partition_column`, a numeric, date or timestamp column, are queried from the database.
    They only control partitioning, so rows where the column is null are also read.
    """

    def load(**source_options: str) -> DataFrame:
        return (
            spark.read.format("jdbc")
            .options(**{**(options or {}), "url": url, **source_options})
            .load()
        )

    if num_connections == 1:
        return load(dbtable=table)
    if not partition_column:
        raise ValueError(
            f"name a column by which to split {table} over {num_connections} connections"
        )

    bounds_query = f"SELECT MIN({partition_column}) AS lowest, MAX({partition_column}) AS highest FROM {table}"
    lower_bound, upper_bound = load(query=bounds_query).first()
    if lower_bound is None:
        return load(dbtable=table)
    return load(
        dbtable=table,
        partitionColumn=partition_column,
        lowerBound=str(lower_bound),
        upperBound=str(upper_bound),
        numPartitions=str(num_connections),
    )
