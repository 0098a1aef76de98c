"""Small synthetic test corpora and pure-Python reference tokenisers."""

import random
import re
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.batches import arrow_schema
from lapsewatch.scratch import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "\n  Padded,\tand BROKEN\r\nover lines \n",
    "Ünïcödé İ ẞ 漢字\u3000かな 😀\u00a0joined \u2028 \x00 \x1c \x85",
    "w" * 70_000,
    "again " * 5_000,
)

# Names that the operators use for internal columns, plus one that requires quoting.
COLLIDING_COLUMNS = (
    *(
        "row",
        "key",
        "digest",
        "group",
        "bucket",
        "node",
        "root",
        "count",
        "copies",
        "part",
    ),
    *(
        "number",
        "features",
        "others",
        "first",
        "rest",
        "_salt",
        "_piece",
        "odd name.with dot",
    ),
)

_ASCII_LOWERCASE_MAP = str.maketrans(ascii_uppercase, ascii_lowercase)

_TABLE_SCHEMAS = {
    "documents": f"{DOCUMENTS_SCHEMA}, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string",
}


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def random_text(
    rng: random.Random, num_words: int, vocabulary: int = 2000, prefix: str = "w"
) -> str:
    return " ".join(f"{prefix}{rng.randrange(vocabulary)}" for _ in range(num_words))


def with_edge_case_rows(rows: list[tuple]) -> list[tuple]:
    """Append edge-case texts, a duplicate row, a duplicate ID, a negative ID and null IDs."""
    (first_id, first_text), (_, second_text) = rows[:2]
    edge_cases = list(enumerate(EDGE_CASE_TEXTS, start=900_000))
    duplicates = [rows[0], (first_id, second_text), (-5, second_text)]
    return [*rows, *edge_cases, *duplicates, (None, first_text), (None, None)]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_small_df(spark, rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMNS))


def assert_colliding_columns_preserved(rows: list) -> None:
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def rows_equal(left, right) -> bool:
    return sorted(map(repr, map(tuple, left))) == sorted(map(repr, map(tuple, right)))


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write all four tables as Parquet. Omitted tables are empty and missing fields are null."""
    for name, ddl in _TABLE_SCHEMAS.items():
        schema = arrow_schema(ddl)
        records = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)
