"""Small input tables for tests. All rows, including the malformed ones, are synthetic."""

import random
from collections.abc import Sequence
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lapsewatch.functions.dates import compact
from lapsewatch.scratch import create_small_df
from lapsewatch.sources.deliveries import FEEDS
from lapsewatch.sources.schemas import (
    DATE_COLUMNS,
    SOURCE_TABLES,
    get_table_schema,
    to_ddl,
)

TABLES = (
    "prior_population",
    "train_population",
    "score_population",
    *SOURCE_TABLES,
    "csv_lines",
)

SHARED_ACCOUNT = "shared"
EDGE_CASE_KEYS = (
    "",
    " padded ",
    "Padded",
    'com,ma "quoted"',
    "line\nbreak\r",
    "#hash",
    "\\N",
    "ｚ",
    "𝄞",
)
INVALID_DATES = (None, 0, -1, 170131, 20170230, 20161301, 20170100, 99999999)
BOUNDARY_DATES = (
    10000101,
    15821010,
    19700101,
    20160229,
    20170101,
    20170131,
    20170228,
    20991231,
)
INT32_MAX = 2**31 - 1

_ARROW_TYPES = {
    "string": "string",
    "int": "int32",
    "bigint": "int64",
    "double": "float64",
}


def table(spark: SparkSession, name: str, rows: Sequence[tuple]) -> DataFrame:
    return create_small_df(spark, rows, to_ddl(get_table_schema(name)))


def write_tables(data_dir: Path, **rows: Sequence[tuple]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLES:
        columns = get_table_schema(name)
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        records = [dict(zip(columns, row, strict=True)) for row in rows.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_tables(data_dir: str) -> dict[str, list[tuple]]:
    return {
        name: [
            tuple(row.values())
            for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        ]
        for name in TABLES
    }


def generate_dirty_tables() -> dict[str, list[tuple]]:
    """Generate tables with data quality issues. One hot key has a third of payments and logs."""
    rng = random.Random(7)
    keys = [SHARED_ACCOUNT, *EDGE_CASE_KEYS, *(f"user{i}" for i in range(70))]

    def generate_population(labels: Sequence) -> list[tuple]:
        return [
            (key, rng.choice(labels))
            for key in [*keys[:10], *rng.sample(keys[10:], 50)]
        ]

    return {
        "prior_population": generate_population([0, 0, 1]),
        "train_population": generate_population([0, 0, 1]),
        "score_population": generate_population([0, 1, None]),
        "members": [_generate_member(rng, key) for key in rng.sample(keys, 60)],
        "payments": _generate_payments(rng, keys[:60]),
        "activity_logs": _generate_logs(rng, [None, *keys[:40], *keys[65:]]),
        "csv_lines": _lines(rng),
    }


def _choose_value(
    rng: random.Random, typical: Sequence, edge_cases: Sequence = (None,)
):
    return rng.choice(edge_cases if rng.random() < 0.08 else typical)


def _random_date(rng: random.Random) -> int | None:
    days_ago = rng.randrange(rng.choice([20, 110, 110, 1100]))
    return _choose_value(
        rng,
        [compact(date(2017, 3, 10) - timedelta(days_ago))],
        INVALID_DATES + BOUNDARY_DATES,
    )


def _random_skewed_key(rng: random.Random, keys: Sequence) -> str | None:
    return (
        SHARED_ACCOUNT
        if rng.random() < 1 / 3
        else rng.choice(keys[: rng.randint(1, len(keys))])
    )


def _generate_member(rng: random.Random, key: str) -> tuple:
    return (
        key,
        _choose_value(rng, [1, 1, 4, 22], [None, INT32_MAX, -INT32_MAX]),
        _choose_value(rng, [0, -5, 10, 11, 35, 79, 80, 100, 101, 1985]),
        _choose_value(
            rng,
            ["male", "female", None, "", "Male", "male ", "nan", 'not "said",\nthanks'],
        ),
        _choose_value(rng, [7, 9, 13, -1]),
        _random_date(rng),
        _random_date(rng),
    )


def _generate_payments(rng: random.Random, keys: Sequence[str]) -> list[tuple]:
    rows = [
        (
            _random_skewed_key(rng, keys),
            _choose_value(rng, [38, 41, 41]),
            _choose_value(rng, [0, 7, 30, 30, 90]),
            _choose_value(rng, [99, 149], [None, INT32_MAX]),
            _choose_value(rng, [99, 149, 0], [None, -INT32_MAX]),
            _choose_value(rng, [0, 1, 1], [None, 2, -1]),
            _choose_value(rng, [0, 0, 0, 0, 1], [None, 2, -1]),
            _random_date(rng),
            _random_date(rng),
        )
        for _ in range(600)
    ]
    rows += rng.choices(rows, k=40)
    return [
        (seq, *row)
        for seq, row in zip(rng.sample(range(10**10), len(rows)), rows, strict=True)
    ]


def _generate_logs(rng: random.Random, keys: Sequence) -> list[tuple]:
    rows = [
        (
            _random_skewed_key(rng, keys),
            _random_date(rng),
            *(_choose_value(rng, range(12), [None, -3, 50_000]) for _ in range(4)),
            _choose_value(
                rng, [rng.randrange(10**6) / 8], [None, float("nan"), -4e6, -0.0]
            ),
        )
        for _ in range(3000)
    ]
    return (
        rows
        + rng.choices(rows, k=60)
        + [(SHARED_ACCOUNT, 20170124, 1, 2, 3, 4, 5.0)] * 90
    )


def _lines(rng: random.Random) -> list[tuple]:
    edge_cases = [
        "",
        "x",
        "1.5",
        "+1",
        "1e3",
        "٣",
        "2147483648",
        "20170230",
        "-",
        "1.00",
        "1.",
        "NaN",
    ]

    def generate_field(name: str) -> str:
        if name == "msno":
            return _choose_value(
                rng, [f"user{rng.randrange(60, 90)}"], ["", " user1\t", "\xa0"]
            )
        if name in DATE_COLUMNS:
            return _choose_value(
                rng, ["20170301", "20170302.0", "020170303"], edge_cases
            )
        return _choose_value(
            rng, ["0", "1", "1.0", " 1 ", "-0"], [*edge_cases, "-2147483648"]
        )

    lines = [("unknown", "other.csv", "msno")]
    for feed in FEEDS:
        names = list(feed.columns)
        layouts = [
            names,
            ["", *names],
            [*names[::-1], "note"],
            names[:-1],
            [*names, names[1]],
            names[1:],
        ]
        for i, layout in enumerate(layouts):
            header = " , ".join(layout) + "\r"
            body = [
                ",".join(map(generate_field, layout))
                for _ in range(90 if i == 0 else 15)
            ]
            body += [
                "",
                " \t\r",
                header,
                body[0],
                body[1] + ",",
                body[2][:5],
                "\v" + body[3] + "\f",
            ]
            rng.shuffle(body)
            lines += [(feed.name, f"part{i}.csv", text) for text in [header, *body]]
        lines.append((feed.name, "header_only.csv", ",".join(names)))
    numbered_lines = [(3 * i - 50, *line) for i, line in enumerate(lines)]
    return rng.sample(numbered_lines, len(numbered_lines))
