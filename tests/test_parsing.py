"""Tests for lenient and strict line parsing, using synthetic and mostly malformed input."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.functions.text import TRIM_CHARS
from gaugeline.operators.parsing import (
    parse_lines,
    records,
    rejected_messages,
    parse_lines_lenient,
)
from gaugeline.schemas import MESSAGE_SCHEMA, METRICS, RECORD_FIELDS
from gaugeline.workspace import create_small_dataframe
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.made_up import EDGE_CASE_NUMBER_STRINGS, make_messages

LENIENT_PARSE_CASES = {
    "2008-12-01,Dock,13.4,22.9,0.6,NA": ("2008-12-01", "Dock", 13.4, 22.9, 0.6),
    "day,site,tmin_c,tmax_c,rain_mm": ("day", "site", None, None, None),
    "2008-12-03,NA,NA,25.7,": ("2008-12-03", "NA", None, 25.7, None),
    '2009-01-01,"Do,ck",1,2,3': ("2009-01-01", '"Do', None, 1.0, 2.0),
    "20, Dock , 1.5d,NaN,Infinity": ("20", " Dock ", 1.5, math.nan, math.inf),
    "\\N,\\N,\\N,2": (None, None, None, 2.0, None),
    ",,1,2,3": ("", "", 1.0, 2.0, 3.0),
    "": ("", None, None, None, None),
}
PARSE_STATUS_CASES = {
    "d,X,1,2,3,anything": "record",
    ",,1,2,3": "record",
    "d,X, NA ": "missing",
    "d,X,1,garbage,NA": "missing",
    "d,X,1,2": "short",
    "": "short",
    "d,X,1,2,": "bad_number",
    "d,X,na,2,3": "bad_number",
    'd,"X,Y",1,2,3': "bad_number",
    None: "null_value",
}

DECIMAL_PATTERN = r"(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
HEXADECIMAL_PATTERN = r"0[xX]([\da-fA-F]+\.?[\da-fA-F]*|\.[\da-fA-F]+)[pP][+-]?\d+"
NUMBER_REGEX = re.compile(
    rf"[+-]?(NaN|Infinity|({DECIMAL_PATTERN}|{HEXADECIMAL_PATTERN})[dDfF]?)", re.ASCII
)
FIELD_STRATEGY = st.one_of(
    st.sampled_from(["1", "-2.5", "30."]),
    st.sampled_from(EDGE_CASE_NUMBER_STRINGS),
    st.text("019.-+edxpNA \t\n", max_size=5),
)
LINE_STRATEGY = st.lists(FIELD_STRATEGY, min_size=3, max_size=7).map(",".join)


def create_messages_df(spark, values):
    return create_small_dataframe(spark, make_messages(list(values)), MESSAGE_SCHEMA)


def test_lenient_parsing_nulls_invalid_fields_and_preserves_whitespace(spark):
    parsed_df = parse_lines_lenient(
        create_messages_df(spark, LENIENT_PARSE_CASES), "msg_value"
    ).select("msg_value", "d", "location", *METRICS)
    assert_same_rows(
        parsed_df, [(line, *fields) for line, fields in LENIENT_PARSE_CASES.items()]
    )


def test_strict_parsing_distinguishes_missing_from_malformed(spark):
    assert (
        dict(
            to_tuples(
                parse_lines(create_messages_df(spark, PARSE_STATUS_CASES)).select(
                    "msg_value", "status"
                )
            )
        )
        == PARSE_STATUS_CASES
    )


def plain_verdict(line: str) -> str:
    fields = [field.strip(TRIM_CHARS) for field in line.split(",")]
    if "NA" in fields[2:5]:
        return "missing"
    if len(fields) < 5:
        return "short"
    if not all(map(NUMBER_REGEX.fullmatch, fields[2:5])):
        return "bad_number"
    return "record" if fields[0] else "empty_date"


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(lines=st.lists(LINE_STRATEGY, min_size=30, max_size=200))
def test_line_classification_matches_python_reference(spark, lines):
    messages_df = create_messages_df(spark, lines)
    statuses = list(enumerate(map(plain_verdict, lines)))
    expected_valid = [(offset,) for offset, status in statuses if status == "record"]
    expected_rejected = [
        (offset, status)
        for offset, status in statuses
        if status not in ("record", "missing")
    ]
    assert_same_rows(records(messages_df).select("msg_offset"), expected_valid)
    assert_same_rows(
        rejected_messages(messages_df).select("msg_offset", "reason"), expected_rejected
    )


def test_records_are_trimmed_and_require_a_date(spark):
    messages_df = create_messages_df(
        spark,
        [" \\N ,\tDock ,1 , 2,3\r\n", "d,,1,2,3", " ,Dock,1,2,3", "d,Dock,NA,2,3"],
    )
    expected = [("\\N", "Dock", 1.0, 2.0, 3.0), ("d", "", 1.0, 2.0, 3.0)]
    assert_same_rows(records(messages_df).select(*RECORD_FIELDS), expected)


def test_rejected_messages_include_raw_value_and_reason(spark):
    messages_df = create_messages_df(
        spark, [" ,Dock,1,2,3", "d,X,NA", "d,X,1,2,3", "d;X;1;2;3 ", None]
    )
    expected = [
        (" ,Dock,1,2,3", "empty_date"),
        ("d;X;1;2;3 ", "short"),
        (None, "null_value"),
    ]
    assert_same_rows(
        rejected_messages(messages_df).select("msg_value", "reason"), expected
    )
