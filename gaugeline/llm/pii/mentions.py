"""The strings of a text that are personal data by their form, and those that might be some kind of identifier."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.corpus import DOCUMENT_KEY, document_key, sanitize_text
from gaugeline.llm.pii.spans import let, find_regex_spans

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Candidate identifiers, anchored at the start of a token: obfuscated email addresses with "at" and "dot" spelled out,
# hexadecimal groups, digit groups, and tokens containing a digit, an underscore or an at sign.
_WORD = r"[\p{L}\p{N}_]++"
_AT = r"(?i: ?[(\[]at[)\]] ?| at (?=[\p{L}\p{N}-]++ dot ))"
_DOT = r"(?i: ?[(\[]dot[)\]] ?| dot |\.)"
_IDENTIFIERS = (
    rf"{_WORD}(?:[.-]{_WORD})*+{_AT}{_WORD}(?:-{_WORD})*+(?:{_DOT}{_WORD})++",
    r"(?:\p{XDigit}{1,4}+::?+){3,7}+\p{XDigit}{1,4}+",
    r"\+?\(?[0-9]++(?:[ ().-]{1,2}+[0-9]++(?![\p{L}_@]))*+(?![\p{L}_@])",
    rf"(?=[\p{{L}}.%+/-]*+[\p{{N}}_@])@?{_WORD}(?:[.%+/@-]{_WORD})*+",
)
_IDENTIFIER = rf"(?<![\p{{L}}\p{{N}}_.%+/@-])(?:{'|'.join(_IDENTIFIERS)})"
_MIN_IDENTIFIER_CHARS = 6

# Cheap prefilter: every mention matches this pattern, while most prose does not.
_IDENTIFIER_PREFILTER = r"[0-9@_]|[(\[][aA][tT]| [dD][oO][tT] "


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_card_number(value: Column) -> Column:
    """Check whether the value has 12 to 19 digits and a valid Luhn checksum."""

    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    digits = _extract_digits(value)
    checksum = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), apply_luhn_weight),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)


class PiiFormat(NamedTuple):
    """A PII format: its regex, a character every match must contain (used as a prefilter) and a match validator."""

    pattern: str
    needs: str
    is_valid: Callable[[Column], Column]


# Quantifiers are possessive and anchored at the start of a run. This finds the same matches as the naive
# patterns while avoiding quadratic backtracking and deep recursion on long runs of digits or letters.
PII_FORMATS = {
    "email": PiiFormat(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: F.lit(True),
    ),
    "ip": PiiFormat(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        ".",
        lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    ),
    "card": PiiFormat(r"[0-9](?:[ -]?[0-9])++", "", _is_card_number),
    "phone": PiiFormat(
        r"\+[0-9][ ().0-9-]+[0-9]",
        "+",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
}


def normalize_identifier(value: Column) -> Column:
    """Lowercase an identifier and strip spaces, parentheses, plus signs and hyphens so that its variants compare equal."""
    return F.translate(F.lower(value), " ()+-", "")


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per distinct `document` and span, with its offsets, `instance` and context `patterns`.

    `forms` lists the `PII_FORMATS` the span is a valid match for, and is empty for other candidate identifiers.
    Matches that fail validation are dropped without retrying their substrings.
    """
    text = F.col("text")

    def tag_matches(matches: Column, format_name: str | None) -> Column:
        return F.transform(
            matches,
            lambda match: match.withField("form", F.lit(format_name).cast("string")),
        )

    def find_valid_matches(fmt: PiiFormat) -> Column:
        matches = F.filter(
            find_regex_spans(text, fmt.pattern),
            lambda match: fmt.is_valid(match["value"]),
        )
        return F.when(text.contains(fmt.needs), matches).otherwise(F.array())

    identifiers = F.filter(
        find_regex_spans(text, _IDENTIFIER),
        lambda match: F.length(normalize_identifier(match["value"]))
        >= _MIN_IDENTIFIER_CHARS,
    )
    all_matches = F.concat(
        *(
            tag_matches(find_valid_matches(fmt), name)
            for name, fmt in PII_FORMATS.items()
        ),
        tag_matches(identifiers, None),
    )
    return (
        docs.select(document_key().alias(DOCUMENT_KEY), sanitize_text().alias("text"))
        .filter(text.rlike(_IDENTIFIER_PREFILTER))
        .select(DOCUMENT_KEY, F.inline(all_matches))
        .withColumns(
            {"instance": normalize_identifier(F.col("value")), "patterns": _patterns()}
        )
        .groupBy(DOCUMENT_KEY, "start", "end", "byte_start", "byte_end", "instance")
        .agg(
            F.collect_set("form").alias("forms"),
            F.min_by("patterns", F.struct("form")).alias("patterns"),
        )
    )


def _patterns() -> Column:
    """Build a mention's context patterns, such as `me at _`, from the adjacent words on the same line."""

    def tokenize(context: Column) -> Column:
        return F.regexp_extract_all(F.lower(context), F.lit(r"\p{L}+"), 0)

    def build_patterns(before: Column, after: Column) -> Column:
        space, slot = F.lit(" "), F.lit(" _ ")
        prev1, prev2 = (F.try_element_at(before, F.lit(-offset)) for offset in (1, 2))
        next1, next2 = (F.get(after, i) for i in (0, 1))
        templates = (
            (prev1, slot),
            (prev2, space, prev1, slot),
            (prev1, slot, next1),
            (slot, next1, space, next2),
        )
        return F.array_compact(
            F.array(*(F.trim(F.concat(*template)) for template in templates))
        )

    return let(
        tokenize(F.substring_index("before", "\n", -1)),
        lambda before: let(
            tokenize(F.substring_index("after", "\n", 1)),
            lambda after: build_patterns(before, after),
        ),
    )
