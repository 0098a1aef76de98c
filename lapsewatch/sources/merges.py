"""Idempotent merges of accepted delivery rows into stored tables.

Stored rows have an ``origin`` column that records their provenance.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.ordering import with_row_number
from lapsewatch.operators.skew import skew_join
from lapsewatch.scratch import checkpoint
from lapsewatch.sources.deliveries import to_storage_format
from lapsewatch.sources.saved import SavedTable
from lapsewatch.sources.schemas import MEMBERS, TRANSACTION


def upsert_profiles(table: SavedTable, incoming_df: DataFrame) -> None:
    """Upsert whole profiles by ``msno``, using the row with the highest ``line_id`` per key."""
    value_columns = [name for name in MEMBERS if name != "msno"]
    latest_df = (
        to_storage_format(incoming_df)
        .groupBy("msno")
        .agg(F.expr(f"max_by(struct({', '.join(value_columns)}), line_id) AS new"))
    )
    table.replace(
        table.read()
        .join(latest_df, "msno", "full")
        .selectExpr(
            "msno",
            *(
                f"if(new IS NULL, {name}, new.{name}) AS {name}"
                for name in value_columns
            ),
            """CASE WHEN new IS NULL THEN origin
                    WHEN origin IN ('kept', 'updated') THEN 'updated'
                    ELSE 'inserted' END AS origin""",
        )
    )


def merge_transactions(table: SavedTable, incoming_df: DataFrame) -> None:
    """Append distinct incoming transactions that are not yet stored, using null-safe equality.

    New rows continue the stored ``seq`` in delivery order. Existing rows are scanned but not
    rewritten, and are shuffled only if the delivery is too large to broadcast.
    """
    stored_df = table.read()
    content = F.struct(*TRANSACTION).alias("content")
    deduped_df = checkpoint(
        to_storage_format(incoming_df)
        .groupBy(content)
        .agg(F.min("line_id").alias("line_id"))
    )
    matched_df = skew_join(
        stored_df.select(content), deduped_df, ["content"], "left_semi"
    ).distinct()
    new_df = with_row_number(
        deduped_df.join(matched_df, "content", "left_anti"), [], ["line_id"], "place"
    )
    last_seq = stored_df.agg(F.max("seq")).collect()[0][0] or 0
    table.append(
        new_df.selectExpr(
            f"{last_seq}L + place AS seq", "content.*", "'delivered' AS origin"
        )
    )
