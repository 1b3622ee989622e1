"""Dictionary encoding for location names, which are slow to sort and are the largest field in a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.lookup import LookupTable
from gaugeline.workspace import materialize


class LocationIndex:
    """Maps each distinct `location` to a numeric ID. `table` is materialized so IDs are stable across task retries."""

    def __init__(self, rows: DataFrame):
        locations = rows.select("location").distinct()
        self.table = materialize(
            locations.withColumn("location_number", F.monotonically_increasing_id()),
            "locations",
        )
        self._by_name = LookupTable(self.table, ["location"])
        self._by_number = LookupTable(self.table, ["location_number"])

    def encode(self, rows: DataFrame) -> DataFrame:
        """Replace `location` with its numeric ID, dropping rows whose location is not in the index."""
        encoded = self._by_name.join(rows).withColumn(
            "location", F.col("location_number")
        )
        return encoded.select(rows.columns)

    def decode(self, rows: DataFrame) -> DataFrame:
        """Replace the numeric ID in `location` with the original name."""
        return self._by_number.join(
            rows.withColumnRenamed("location", "location_number")
        ).select(rows.columns)
