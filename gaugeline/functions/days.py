"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def real_day(text: Column) -> Column:
    """Parse `text` strictly as yyyy-MM-dd; return null unless it is a valid date in the years 1 to 9999."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def period_keys(date_col: str) -> Column:
    """Return a date's three period keys: its month `yyyy-MM`, its year `yyyy`, and `all`."""
    date_str = F.col(date_col).cast("string")
    return F.array(
        F.substring(date_str, 1, 7), F.substring(date_str, 1, 4), F.lit("all")
    )
