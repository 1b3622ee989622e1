"""Builders for small test datasets. All rows are synthetic, and many are deliberately malformed."""

import json
import math
import random
import struct
from collections.abc import Iterable, Iterator
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gaugeline.schemas import MEANS, RECORD_FIELDS
from gaugeline.sources.datasets import SCHEMAS, dataset_path

ORDER_SCHEMA = (
    "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
    "o_orderdate timestamp_ntz, o_orderpriority string"
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}

CITY = "Köln"
# A dense cluster spanning the antimeridian, stations whose 50 km radius partly covers it, and polar stations.
STATION_COORDINATES = {
    CITY: (-20.0, 179.999),
    "Twin": (-20.0, 179.999),
    "Dock": (-20.004, -179.995),
    "Park": (-20.008, 179.99),
    "Mill": (-19.995, 180.0),
    "Rim North": (-19.551, 180.0),
    "Rim East": (-20.0, -179.523),
    "Pole": (90.0, 0.0),
    "Ice 1": (89.8, 10.0),
    "Ice 2": (89.9, -170.0),
    "On Node": (0.5, -0.5),
}
EDGE_CASE_LOCATIONS = [
    *("KÖLN", "Ko\N{COMBINING DIAERESIS}ln", " Köln\t", "", " ", "NA", "\\N"),
    *("0-X", "X", "-X", "a😀", "a\uffee", "L" * 600),
]
EDGE_CASE_DATES = [
    *(
        "",
        " ",
        "20",
        "20-0",
        "\\N",
        "day",
        "2021-02-29",
        "2020-13-01",
        "0000-01-01",
        "2020-1-5",
        " 2020-01-05",
    ),
    *("2020-01-5 ", "2020-01-05T", "２０２０-01-05", "😀😀😀😀😀"),
    *("0001-03-05", "1582-10-10", "9999-12-31", "1969-12-31"),
]
EDGE_CASE_NUMBER_STRINGS = [
    *(
        "NA",
        " NA ",
        "na",
        "",
        "nan",
        "inf",
        "NaN",
        "-NaN",
        "Infinity",
        "-Infinity",
        "infinity",
        "1.5d",
        "2F",
        "7.",
    ),
    *(
        ".5",
        "1e2",
        "0x1p3",
        "0x1.8p1d",
        "0x10",
        "+-1",
        "２",
        "3\xa0",
        "\t4 ",
        "-0",
        "1.50",
        "\\N",
        "1_0",
        '"1"',
        ".",
    ),
]
EDGE_CASE_METRIC_VALUES = [
    None,
    None,
    math.nan,
    math.inf,
    -math.inf,
    -999.0,
    9999.9,
    -90.0,
    60.0,
    60.1,
    -0.0,
    -0.1,
    1.0,
    2000.0,
]


def make_utc_timestamp(
    year: int, month: int = 1, day: int = 1, **offset: float
) -> datetime:
    return datetime(year, month, day, tzinfo=UTC) + timedelta(**offset)


def write_parquet(path: str | Path, schema_ddl: str, rows: list[tuple]) -> None:
    schema = pa.schema(
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema_ddl.split(","))
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_text_files(folder: Path, **files: list[str]) -> str:
    """Write each list of lines to `<name>.csv` in `folder` and return the folder path."""
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / f"{name}.csv").write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def make_messages(
    values: list[str | None], first_offset: int = 0, topic: str = "feed"
) -> list[tuple]:
    """Build messages for a single partition, all with the same timestamp."""
    return [
        (topic, 0, offset, None, value, make_utc_timestamp(2024))
        for offset, value in enumerate(values, first_offset)
    ]


def make_readings(rows: Iterable[tuple]) -> list[tuple]:
    """Build readings from rows of a date string, a location and three metrics, timestamped in input order."""
    return [
        (reading_id, *row, make_utc_timestamp(2024, hours=reading_id))
        for reading_id, row in enumerate(rows)
    ]


def write_data_folder(folder: Path, **datasets: list[tuple]) -> str:
    """Write all datasets to `folder` and return its path. Unspecified datasets are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema_ddl in {**SCHEMAS, "orders": ORDER_SCHEMA}.items():
        write_parquet(
            dataset_path(str(folder), name), schema_ddl, datasets.get(name, [])
        )
    return str(folder)


def generate_edge_case_datasets(seed: int) -> dict[str, list[tuple]]:
    """Generate all datasets with far more ties, duplicates and malformed values than real feeds have."""
    rng = random.Random(seed)
    lines, files = _files(rng)
    datasets = {
        "weather_lines": lines,
        "input_files": files,
        "weather_messages": _generate_messages(rng),
        "weather_readings": _generate_readings(rng),
        "store_cells": _cells(rng),
        "index_documents": _generate_documents(rng),
        "stations": _generate_stations(rng),
        "orders": _generate_orders(),
    }
    for rows in datasets.values():
        rng.shuffle(rows)
    return datasets


def _maybe_inject_edge_case(
    rng: random.Random, probability: float, edge_cases: list, default
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_csv_line(rng: random.Random) -> str:
    day = _maybe_inject_edge_case(
        rng,
        0.25,
        EDGE_CASE_DATES,
        f"{rng.choice([2020, 2023])}-01-{rng.randint(1, 9):02}",
    )
    location = _maybe_inject_edge_case(
        rng, 0.3, EDGE_CASE_LOCATIONS, rng.choice([CITY, CITY, "Twin", "Dock"])
    )
    metrics = [
        _maybe_inject_edge_case(
            rng, 0.1, EDGE_CASE_NUMBER_STRINGS, rng.choice(["0", "1.5", "-95", "70"])
        )
        for _ in range(7)
    ]
    fields = [day, location, *metrics[: rng.choice([3, 3, 5, 7])]]
    malformed_lines = [
        *(
            "",
            " \t",
            ",,,,",
            ",".join(fields[:3]),
            ";".join(fields).replace(".", ","),
            "\t".join(fields),
        ),
        *(
            ",".join(f'"{field}"' for field in fields),
            f'{day},"Dock, East",1,2,3',
            f'{day},Dock,1,2,"3',
        ),
        *("20,0-X,1,2,3", "20-0,X,4,5,6"),
    ]
    return _maybe_inject_edge_case(rng, 0.15, malformed_lines, ",".join(fields))


def _files(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    headers = [
        "day,site,a,b,c",
        "day,site,a,b,c,wind,sun",
        "day,site,a,b,c,sun,sun,,5",
        " day,site,a,b,c,fog",
        "day",
    ]
    contents = [
        [rng.choice(headers)] * (size % 3)
        + [_generate_csv_line(rng) for _ in range(size)]
        for size in (1, 3, 40, 61, 92, 700)
    ]
    contents += [
        [header, *(_generate_csv_line(rng) for _ in range(30)), header]
        for header in headers
    ]
    original = contents[3]
    contents += [original, original, original, original[::-1]]
    contents += [["a", "a", "b"], ["c", "c", "b"], ["day"], ["day"], [], []]
    contents.append(["\N{BYTE ORDER MARK}2020-01-01,Dock,1,2,3"] * 300)

    lines, files = [], []
    for file_index, content in enumerate(contents):
        file_id = rng.randrange(-(2**62), 2**62)
        line_numbers = sorted(
            rng.sample(range(-5, 2**40 if file_index % 2 else 800), len(content))
        )
        lines += [
            (file_id, line_no, text)
            for line_no, text in zip(line_numbers, content, strict=True)
        ]
        if file_index % 10 != 2:
            arrived_at = make_utc_timestamp(
                rng.choice([2021, 2022]), microseconds=rng.choice([-1, 0])
            )
            files.append((file_id, f"{file_index % 9}.csv", arrived_at))
    return lines, files


def _generate_messages(rng: random.Random) -> list[tuple]:
    partitions = [("test2", 0, 0, 900), ("test2", 1, 0, 300), ("test2", 7, 2**40, 60)]
    partitions += [("Test2", 0, 5, 20), ("é/=%", 0, 0, 9), ("", 3, 1, 9)]
    messages = []
    for topic, partition, offset, message_count in partitions:
        for i in range(message_count):
            offset += _maybe_inject_edge_case(rng, 0.05, [2, 3, 100], 1)
            well_formed_line = (
                f"2020-01-0{i % 4 + 1},Dock,1,{rng.choice(['2', 'NA'])},3"
            )
            line = _generate_csv_line(rng)
            value = (
                well_formed_line
                if i < 12
                else _maybe_inject_edge_case(
                    rng, 0.06, [None, f"{line}\r\n", f"{line}\n{line}"], line
                )
            )
            sent_at = make_utc_timestamp(
                rng.choice([2020, 2023, 2024]),
                days=rng.randint(0, 9),
                microseconds=rng.choice([-1, 0]),
            )
            messages.append(
                (topic, partition, offset, rng.choice([None, CITY]), value, sent_at)
            )
    return messages


def _generate_station_series(
    rng: random.Random, station_index: int, location: str
) -> Iterator[tuple]:
    """Yield one station's time series, including warm spells, outages, corrections and late arrivals."""
    start_date = date(2021, 1, 1) + timedelta(days=110 * station_index)
    for day_offset in range((date(2024, 2, 10) - start_date).days):
        day = start_date + timedelta(days=day_offset)
        base_temp = (
            station_index
            + 8 * math.sin(day.toordinal() / 58.1)
            + 5 * (day_offset % 40 < 4)
        )
        for _ in range(
            0
            if day_offset % 97 < station_index
            else rng.choice([0] + [1] * 50 + [2, 3])
        ):
            raw_metrics = [
                base_temp - rng.uniform(0, 9),
                base_temp + rng.gauss(0, 3),
                rng.choice([0] * 9 + [0.9, 1, 12.5]),
            ]
            metrics = [
                _maybe_inject_edge_case(
                    rng, 0.015, EDGE_CASE_METRIC_VALUES, round(value, 1)
                )
                for value in raw_metrics
            ]
            delay = _maybe_inject_edge_case(rng, 0.03, [-2, 0, 3, 32, 400], 1)
            jitter = _maybe_inject_edge_case(rng, 0.1, [-1, 1], 0)
            received_at = make_utc_timestamp(
                day.year, day.month, day.day, days=delay, microseconds=jitter
            )
            yield day.isoformat(), location, *metrics, received_at


def _generate_readings(rng: random.Random) -> list[tuple]:
    rows = [
        row
        for station_index, location in enumerate(STATION_COORDINATES)
        for row in _generate_station_series(rng, station_index, location)
    ]
    hot_key_metrics = [
        (1.0, 2.0, 0.0),
        (1.0, 2.0, -0.0),
        (1.0, math.nan, 0.0),
        (None, 2.0, 0.0),
        (None, None, None),
    ]
    for _ in range(1500):
        rows.append(
            (
                "2023-12-31",
                CITY,
                *rng.choice(hot_key_metrics),
                make_utc_timestamp(2024, hours=rng.randint(-3, 3)),
            )
        )
    for _ in range(400):
        metrics = [
            _maybe_inject_edge_case(rng, 0.3, EDGE_CASE_METRIC_VALUES, 5.0)
            for _ in range(3)
        ]
        day, location = rng.choice([*EDGE_CASE_DATES, None, "2022-05-05"]), rng.choice(
            [*EDGE_CASE_LOCATIONS, None, CITY]
        )
        received_at = make_utc_timestamp(
            rng.choice([2023, 2024]), 2, 1, microseconds=rng.choice([-1, 0])
        )
        rows.append((day, location, *metrics, received_at))
    reading_ids = rng.sample(range(-(2**61), 2**61), len(rows))
    readings = [
        (reading_id, *row) for reading_id, row in zip(reading_ids, rows, strict=True)
    ]
    return readings + rng.sample(readings, 300) + readings[:1] * 200


def _cells(rng: random.Random) -> list[tuple]:
    row_keys = [
        "",
        *(f"{year}-01-{day:02}" for year in (2014, 2016, 2022) for day in range(1, 10)),
    ]
    malformed_values = [
        b"",
        b"\xff\xfe",
        b"\xed\xa0\x80",
        b"\xc0\x80",
        b"\xff" * 8,
        b"123456789",
    ]
    cells = []
    for put_id in range(400):
        row_key = rng.choice(row_keys)
        written_at = make_utc_timestamp(2016, hours=rng.randint(0, 5))
        encoded_metrics = [
            struct.pack(
                ">d",
                rng.choice(
                    [*EDGE_CASE_METRIC_VALUES[2:], 5e-324, 1.7e308, rng.random()]
                ),
            )
            for _ in range(3)
        ]
        values = [
            row_key.encode(),
            rng.choice([CITY, "", "X", " X"]).encode(),
            *encoded_metrics,
            b"note",
        ]
        for qualifier, value in zip((*RECORD_FIELDS, "Date"), values, strict=True):
            cell_key = (
                _maybe_inject_edge_case(rng, 0.02, ["other"], row_key),
                _maybe_inject_edge_case(rng, 0.03, ["Info"], "info"),
                qualifier,
            )
            cell = (
                put_id,
                *cell_key,
                _maybe_inject_edge_case(rng, 0.08, malformed_values, value),
                written_at,
            )
            cells += [cell] * _maybe_inject_edge_case(rng, 0.1, [0, 2], 1)
    return cells


def _generate_documents(rng: random.Random) -> list[tuple]:
    edge_case_means = [-2.5, 1e-30, 1e300, 10**25, "1.5", "NaN", None, True, [1]]
    documents = []
    for i in range(500):
        fields = {
            "year": _maybe_inject_edge_case(
                rng, 0.15, [2010, None, "", ["2010"]], str(rng.randint(2010, 2014))
            ),
            "location": _maybe_inject_edge_case(
                rng,
                0.1,
                [None, 7, {"name": "X"}, True],
                rng.choice(EDGE_CASE_LOCATIONS),
            ),
            **{
                mean: _maybe_inject_edge_case(
                    rng, 0.4, edge_case_means, rng.choice([1, rng.random()])
                )
                for mean in MEANS
            },
            "Year": "1999",
            "extra": {"year": "1888"},
        }
        sampled_fields = dict(rng.sample(list(fields.items()), rng.choice([6, 7])))
        text = json.dumps(
            sampled_fields, ensure_ascii=i % 2, indent=rng.choice([None, 1])
        )
        malformed_docs = [
            "",
            "null",
            f"[{text}]",
            text[:-1],
            text[:20],
            text.replace('"', "'"),
        ]
        malformed_docs += [f"{text} x", f"{text},{text}", f"{text}]"]
        doc_key = rng.choice("aZ😀\uffee") + str(i)
        indexed_at = make_utc_timestamp(2016, days=rng.randint(0, 1))
        documents.append(
            (
                doc_key,
                indexed_at,
                _maybe_inject_edge_case(rng, 0.2, malformed_docs, f" {text}\n"),
            )
        )
    return documents


def _generate_stations(rng: random.Random) -> list[tuple]:
    positions = {
        **STATION_COORDINATES,
        "X": (-999.0, 0.0),
        "NA": (None, 1.0),
        "": (math.nan, 1.0),
        "Silent": (-20.0, 180.0),
    }
    districts = ["North", "north", "unknown", "", None]
    return [
        (name, rng.choice(districts), *position, 10.0)
        for name, position in positions.items()
    ]


def _generate_orders() -> list[tuple]:
    return [
        (
            2**63 - 1,
            -(2**63),
            " o\r\n\N{LINE SEPARATOR}😀\x00",
            math.nan,
            datetime(2021, 3, 14, 2, 30, 0, 1),
            "",
        ),
        (0, None, None, None, None, None),
        (1, 2**53 + 1, "NaN", -math.inf, datetime(1, 1, 1), 'null "quoted" \\'),
        (
            2,
            0,
            "F",
            5e-324,
            datetime(9999, 12, 31, 23, 59, 59, 999999),
            "\N{BYTE ORDER MARK}",
        ),
        (3, 0, "F", 0.1 + 0.2, datetime(1582, 10, 10), "x"),
    ]
