"""Read and write CSV files with a common header. For files of mixed layouts, see ``deliveries``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lapsewatch.sources.line_numbers import with_line_numbers
from lapsewatch.sources.saved import VersionedFolder
from lapsewatch.sources.schemas import to_ddl, quoted

MAX_ROWS_PER_FILE = 150_000_000

LINE_METADATA_COLUMNS = ("file_name", "fault", "line_text")

# Maps alternative header names found in exports to canonical column names.
HEADER_ALIASES = {"date": "log_date"}

# Null is written as an empty field and an empty string as "". On read, Spark distinguishes them
# only if nullValue is a sentinel that never occurs in the data.
_READ_OPTIONS = {"header": True, "escape": '"', "nullValue": "\x00null\x00"}
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame,
    path: str,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
    partition_by: Sequence[str] = (),
) -> None:
    """Write a DataFrame to a new directory of CSV files with headers, keeping strings verbatim."""
    writer = df.write.options(**_WRITE_OPTIONS, maxRecordsPerFile=max_rows_per_file)
    writer.partitionBy(*partition_by).csv(path)


def publish_csv(
    df: DataFrame,
    out_dir: str,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write a DataFrame as the next version of a CSV output and return the data read back.

    The read is splittable unless a value contains a line break, which requires ``multiLine``.
    """
    spark = df.sparkSession
    observation = Observation()
    concatenated = F.concat_ws(
        "", *(quoted(name) for name, dtype in df.dtypes if dtype == "string")
    )
    multiline_count = F.count_if(
        concatenated.contains("\n") | concatenated.contains("\r")
    ).alias("line_breaks")
    version = VersionedFolder(spark, out_dir).publish(
        lambda path: write_csv(
            df.observe(observation, multiline_count),
            path,
            max_rows_per_file,
            partition_by,
        )
    )
    reader = spark.read.schema(to_ddl(dict(df.dtypes)))
    reader = reader.options(
        **_READ_OPTIONS, multiLine=observation.get["line_breaks"] > 0
    )
    return reader.csv(version.path).select(*map(quoted, df.columns))


def publish_report(report: DataFrame, out_dir: str, *sort_cols: str | Column) -> None:
    """Publish a small table, such as one row per model or feature, as a single sorted file."""
    sorted_df = report.repartition(1).sortWithinPartitions(*sort_cols)
    VersionedFolder(report.sparkSession, out_dir).publish(
        lambda path: write_csv(sorted_df, path)
    )


def write_predictions(scores: DataFrame, out_dir: str) -> DataFrame:
    """Publish each subscriber's ``score`` under the header ``msno,is_churn``."""
    return publish_csv(scores.selectExpr("msno", "score AS is_churn"), out_dir)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read ``msno`` and ``score`` from a predictions file or directory."""
    df = read_csv(spark, path, {"msno": "string", "is_churn": "double"})
    return df.withColumnRenamed("is_churn", "score")


def read_csv(
    spark: SparkSession, path: str, columns: Mapping[str, str], multiline: bool = False
) -> DataFrame:
    """Read ``columns`` via :func:`validate_csv`, failing with the details of a malformed line."""
    error_message_expr = "concat(fault, ' in ', file_name, ': ', line_text)"
    validated_df = validate_csv(spark, path, columns, multiline)
    return validated_df.filter(
        f"isnull(assert_true(fault IS NULL, {error_message_expr}))"
    ).drop(*LINE_METADATA_COLUMNS)


def validate_csv(
    spark: SparkSession, path: str, columns: Mapping[str, str], multiline: bool = False
) -> DataFrame:
    """Read a CSV file or directory and flag malformed lines.

    Returns the declared ``columns``, matched by header name, plus ``LINE_METADATA_COLUMNS``.
    ``fault`` is ``wrong_width`` if a line has too few or too many fields, and ``bad_value`` if a
    field cannot be cast to its column's type. For valid lines, ``fault`` and ``line_text`` are
    null. Integers may be written as ``30.0``. Undeclared columns, such as an index, are ignored.

    If ``seq`` is declared but not in the header, it is generated in file name and line order. All
    files in a directory must have the same header; a mismatch fails the read instead of
    misaligning columns. ``multiline`` allows line breaks in quoted fields, but makes the files
    unsplittable.
    """
    header_names, raw_df = _fields(spark, path, multiline)
    header_to_field = {
        HEADER_ALIASES.get(name, name): f"_{index}"
        for index, name in enumerate(header_names)
    }
    if missing_cols := [
        name for name in columns if name not in header_to_field and name != "seq"
    ]:
        raise ValueError(f"the header of {path} lacks {missing_cols}")
    fields = {
        name: header_to_field[name] for name in columns if name in header_to_field
    }
    cast_exprs = {
        f"{field}_typed": F.expr(_cast_field_sql(field, columns[n]))
        for n, field in fields.items()
    }
    cast_failed = " OR ".join(
        f"({f}_typed IS NULL AND {f} != '')" for f in fields.values()
    )
    error_type_expr = (
        f"if(_unsplit IS NOT NULL, 'wrong_width', if({cast_failed}, 'bad_value', NULL))"
    )
    raw_line_expr = f"coalesce(_unsplit, array_join(array({', '.join(raw_df.columns[:-1])}), ',', ''))"
    flagged_df = raw_df.withColumns(cast_exprs).withColumn(
        "_fault", F.expr(error_type_expr)
    )
    parsed_df = flagged_df.selectExpr(
        *(f"{field}_typed AS {quoted(name)}" for name, field in fields.items()),
        "_metadata.file_name AS file_name",
        "_fault AS fault",
        f"if(_fault IS NULL, NULL, {raw_line_expr}) AS line_text",
    )
    if "seq" in columns and "seq" not in header_to_field:
        parsed_df = with_line_numbers(parsed_df, "seq")
    return parsed_df.select(*map(quoted, columns), *LINE_METADATA_COLUMNS)


def _fields(
    spark: SparkSession, path: str, multiline: bool
) -> tuple[list[str], DataFrame]:
    """Return the header names and a DataFrame of raw string fields ``_0``, ``_1``, etc.

    The corrupt record column ``_unsplit`` holds any line whose field count differs from the header.
    """
    # Disable column pruning, or the parser would not detect lines with the wrong number of fields.
    options = _READ_OPTIONS | {"multiLine": multiline, "columnPruning": False}
    header_row = spark.read.options(**options).csv(path, header=False).first() or ()
    # Spark validates each file's header against these names, reading a blank name as nullValue.
    header_names = [
        options["nullValue"] if name is None else name for name in header_row
    ]
    schema = StructType(
        [StructField(name, StringType()) for name in [*header_names, "_unsplit"]]
    )
    reader = spark.read.schema(schema).options(**options, enforceSchema=False)
    raw_df = reader.csv(path, columnNameOfCorruptRecord="_unsplit")
    positional_names = (f"_{index}" for index in range(len(header_names)))
    return [name.strip() for name in header_names], raw_df.toDF(
        *positional_names, "_unsplit"
    )


def _cast_field_sql(field: str, dtype: str) -> str:
    if dtype in ("int", "bigint"):
        # Trimming is slow, so short-circuit on fields without a decimal point.
        has_zero_fraction = (
            f"contains({field}, '.') AND endswith(trim(TRAILING '0' FROM {field}), '.')"
        )
        integer_part = f"left({field}, length(trim(TRAILING '0' FROM {field})) - 1)"
        return f"try_cast(if({has_zero_fraction}, {integer_part}, {field}) AS {dtype})"
    return f"try_cast({field} AS {dtype})"
