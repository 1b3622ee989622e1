"""Encode and decode cells of a byte-oriented key-value store: UTF-8 text and big-endian IEEE 754 doubles.

Spark has no function to reinterpret bits, so doubles are decomposed arithmetically. Scaling by
a power of two is exact, so both encoding and decoding are lossless, even for subnormal numbers.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 52
_HIDDEN_BIT = 1 << _FRACTION_BITS
_MIN_EXPONENT = -1022
_SIGN_BIT = -(1 << 63)
_INFINITY_BITS = 0x7FF0000000000000
_NAN_BITS = 0x7FF8000000000000


def encode_double(value: Column) -> Column:
    """Encode a double as eight bytes. Every NaN becomes the canonical quiet NaN."""
    magnitude = F.abs(value)
    # The rounded logarithm is the exponent or one above it, regardless of floating-point error in log2.
    rounded_log2 = F.rint(F.log2(magnitude))
    exponent = F.greatest(
        rounded_log2 - (magnitude < F.pow(2.0, rounded_log2)).cast("int"),
        F.lit(_MIN_EXPONENT),
    )
    significand = (magnitude / F.pow(2.0, exponent - _FRACTION_BITS)).cast("long")
    # A normal number's hidden bit carries into the exponent field and completes its bias.
    finite_bits = (
        F.shiftleft((exponent - _MIN_EXPONENT).cast("long"), _FRACTION_BITS)
        + significand
    )
    unsigned_bits = F.when(magnitude == math.inf, _INFINITY_BITS).otherwise(finite_bits)
    # Negative zero can only be detected by the sign of its reciprocal.
    is_negative = (value < 0) | (F.pow(value, -1.0) < 0)
    bits = F.when(F.isnan(value), _NAN_BITS).otherwise(
        unsigned_bits + F.when(is_negative, _SIGN_BIT).otherwise(0)
    )
    return F.unhex(F.lpad(F.hex(bits), 16, "0"))


def decode_double(cell: Column) -> Column:
    """Decode an eight-byte cell as a double; return null for any other length."""
    bits = F.conv(F.hex(F.when(F.length(cell) == 8, cell)), 16, -10).cast("long")
    unsigned_bits = bits.bitwiseAND(~_SIGN_BIT)
    exponent_offset = F.greatest(
        F.shiftright(unsigned_bits, _FRACTION_BITS) - 1, F.lit(0)
    )
    significand = unsigned_bits - exponent_offset * _HIDDEN_BIT
    # Above the maximum exponent the product intentionally overflows, which decodes infinity.
    magnitude = significand * F.pow(
        2.0, exponent_offset + (_MIN_EXPONENT - _FRACTION_BITS)
    )
    return magnitude * F.when(unsigned_bits > _INFINITY_BITS, math.nan).when(
        bits < 0, -1.0
    ).otherwise(1.0)


def encode_text(text: Column) -> Column:
    """Encode `text` as UTF-8 bytes."""
    return text.cast("binary")


def decode_text(cell: Column) -> Column:
    """Decode a cell as text; return null if it is not valid UTF-8."""
    return F.try_validate_utf8(cell.cast("string"))
