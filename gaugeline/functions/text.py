"""Parse fields and numbers from comma-delimited text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character up to U+0020: the space and the control characters.
TRIM_CHARS = "".join(map(chr, range(0x21)))

# Sentinels for a null in a text table and for a value that a station did not measure.
NULL_MARKER = "\\N"
MISSING_MARKER = "NA"

# Spark's text readers drop this character at the start of a file.
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_NUMBER_START = r"\A[\x00-\x20]*+[+-]?(?:[0-9.]|NaN|Infinity)"


def trim_blanks(text: Column | str) -> Column:
    """Trim leading and trailing spaces and control characters from `text`."""
    return F.btrim(text, F.lit(TRIM_CHARS))


def split_fields(line: Column | str, num_fields: int | None = None) -> Column:
    """Split on every comma, quoted or not. Anything after the first `num_fields` fields is left unsplit."""
    return F.split(line, ",", -1 if num_fields is None else num_fields + 1)


def to_number(text: Column) -> Column:
    """Parse `text` as a double; return null if it is invalid.

    Padding, exponents, hexadecimal floats, a `d` or `f` suffix, `NaN` and `Infinity` are accepted.
    Spark's cast also accepts `nan` and `inf` case-insensitively, so a prefix check rejects those
    spellings. Most values start with a digit and skip the regular expression.
    """
    return F.when(
        text.between("0", ":") | text.rlike(_NUMBER_START), text.try_cast("double")
    )


def year_prefix(date: Column | str) -> Column:
    """Return the first four characters of an unvalidated date string, or fewer if it is shorter."""
    return F.substring(date, 1, 4)
