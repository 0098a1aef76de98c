"""Ingest delivered CSV files that may have different layouts and malformed lines.

A delivery is a table with one row per line: ``line_id``, ``feed``, ``file_name`` and ``line_text``.
The line with the lowest ``line_id`` in a file is its header. Fields are comma-separated, unquoted.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.dates import parse_compact_date, to_compact_date
from lapsewatch.operators.skew import skew_join
from lapsewatch.scratch import checkpoint
from lapsewatch.sources import schemas
from lapsewatch.sources.line_numbers import with_line_numbers
from lapsewatch.sources.saved import SavedTable

WHITESPACE = " \t\n\v\f\r"
INTEGER_PATTERN = r"\A-?[0-9]++(\.0)?\z"
DECIMAL_PATTERN = r"\A-?[0-9]++(\.[0-9]++)?\z"


@dataclass(frozen=True)
class Feed:
    """A type of delivered file: its schema and a SQL predicate that parsed rows must satisfy."""

    name: str
    columns: dict[str, str]
    rule: str = "true"


POPULATION_FEED = Feed("population", schemas.POPULATION, rule="is_churn IN (0, 1)")
MEMBERS_FEED = Feed("members", schemas.MEMBERS)
PAYMENTS_FEED = Feed("payments", schemas.TRANSACTION)
ACTIVITY_FEED = Feed("activity", schemas.ACTIVITY)
FEEDS = (POPULATION_FEED, MEMBERS_FEED, PAYMENTS_FEED, ACTIVITY_FEED)


def read_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of the files in ``<folder>/<feed>/``, numbered by file and position."""
    lines = spark.read.text(f"{folder}/*/*").selectExpr(
        "element_at(split(_metadata.file_path, '/'), -2) AS feed",
        "_metadata.file_name AS file_name",
        "value AS line_text",
    )
    return with_line_numbers(lines, "line_id").select(*schemas.CSV_LINES)


def to_storage_format(accepted_df: DataFrame) -> DataFrame:
    """Convert the date columns of accepted rows to the stored ``yyyyMMdd`` integer format."""
    date_columns = schemas.DATE_COLUMNS.intersection(accepted_df.columns)
    return accepted_df.withColumns(
        {name: to_compact_date(name) for name in date_columns}
    )


def validate_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's lines using each file's header and add a validation status, ``finding``.

    The status is the first match among ``header``, ``blank``, ``wrong_width``, ``missing_key`` and
    ``bad_value``, otherwise ``accepted``. Columns are matched by name; unknown columns are ignored
    and missing columns are null. Fields are trimmed, and empty fields become null.
    """
    lines = lines.filter(F.col("feed") == feed.name).select(
        "file_name", "line_id", "line_text"
    )
    joined_df = skew_join(
        lines, checkpoint(_parse_headers(lines, feed)), ["file_name"], "inner"
    )
    split_df = joined_df.withColumn("_fields", F.split("line_text", ","))
    # A column missing from the header has index -1, for which get() returns null.
    trimmed_df = split_df.withColumns(
        {
            f"_{name}": _trim(F.expr(f"get(_fields, _places[{index}])"))
            for index, name in enumerate(feed.columns)
        }
    )
    typed_df = trimmed_df.withColumns(
        {
            name: _cast_field(F.col(f"_{name}"), dtype)
            for name, dtype in feed.columns.items()
        }
    ).withColumns(
        {
            name: parse_compact_date(name)
            for name in feed.columns
            if name in schemas.DATE_COLUMNS
        }
    )
    cast_failed = " OR ".join(
        f"(_{name} != '' AND {name} IS NULL)" for name in feed.columns
    )
    status = (
        F.when(F.expr("line_id = _header_id"), "header")
        .when(_trim(F.col("line_text")) == "", "blank")
        .when(F.expr("size(_fields) != _width"), "wrong_width")
        .when(F.expr("msno IS NULL"), "missing_key")
        .when(F.expr(f"{cast_failed} OR ({feed.rule}) IS NOT TRUE"), "bad_value")
        .otherwise("accepted")
    )
    return typed_df.select(*lines.columns, *feed.columns, status.alias("finding"))


def get_accepted_rows(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's accepted lines as typed rows, with their ``line_id``."""
    row_struct = f"struct(line_id, {', '.join(feed.columns)})"
    # Avoid a filter: predicate pushdown would make Spark split each line once per condition.
    return validate_lines(lines, feed).selectExpr(
        f"inline(if(finding = 'accepted', array({row_struct}), NULL))"
    )


class LoadedFeed:
    """Stores a feed's typed rows, its rejected lines and the names of its ingested files.

    All three are committed in one atomic write, so a crash cannot lose a file or load it twice.
    """

    def __init__(self, spark: SparkSession, folder: str, feed: Feed):
        self.feed = feed
        self.table = SavedTable(
            spark, f"{folder}/{feed.name}", partition_by=["outcome"]
        )

    def load(self, lines: DataFrame) -> None:
        """Ingest a delivery, skipping files that have already been loaded."""
        if self.table.latest():
            feed_lines = lines.filter(F.col("feed") == self.feed.name)
            lines = skew_join(feed_lines, self.files(), ["file_name"], "left_anti")
        fields = [
            f"if(finding = 'accepted', {name}, NULL) AS {name}"
            for name in self.feed.columns
        ]
        self.table.append(
            validate_lines(lines, self.feed).selectExpr(
                "file_name",
                "line_id",
                *fields,
                "nullif(finding, 'accepted') AS reason",
                "if(finding = 'accepted', NULL, line_text) AS line_text",
                "if(finding IN ('accepted', 'header', 'blank'), finding, 'rejected') AS outcome",
            )
        )

    def accepted(self) -> DataFrame:
        return self._lines("accepted").select("file_name", *self.feed.columns)

    def rejected(self) -> DataFrame:
        return self._lines("rejected").select(
            "file_name", "line_id", "reason", "line_text"
        )

    def files(self) -> DataFrame:
        return self._lines("header").select("file_name")

    def _lines(self, outcome: str) -> DataFrame:
        return self.table.read().filter(F.col("outcome") == outcome)


def _parse_headers(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return each file's header line ID, field count and 0-based index of each declared column."""
    headers = lines.groupBy("file_name").agg(
        F.expr("min(line_id) AS _header_id"),
        F.expr("min_by(line_text, line_id) AS header"),
    )
    indices = ", ".join(
        f"int(array_position(names, '{name}')) - 1" for name in feed.columns
    )
    return headers.withColumn(
        "names", F.transform(F.split("header", ","), _trim)
    ).selectExpr(
        "file_name",
        "_header_id",
        "size(names) AS _width",
        f"array({indices}) AS _places",
    )


def _trim(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITESPACE))


def _cast_field(text: Column, dtype: str) -> Column:
    """Cast a trimmed field to ``dtype``, returning null if it is empty or invalid."""
    if dtype == "string":
        return F.when(text != "", text)
    if not dtype.endswith("int"):
        return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(dtype))
    return F.when(
        text.rlike(INTEGER_PATTERN), F.substring_index(text, ".", 1).try_cast(dtype)
    )
