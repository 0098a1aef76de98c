"""Payment features updated incrementally from a stream of transactions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.features.payments import PAYMENT_ORDER, PLAN_ATTRIBUTES, dated_payments
from lapsewatch.features.summaries import COUNTERS, summarise_payments
from lapsewatch.scratch import checkpoint
from lapsewatch.sources.saved import UpsertTable
from lapsewatch.streaming.follower import StreamingTableWriter

RECENT_ROWS = 3


class PaymentCounters(StreamingTableWriter):
    """Maintains each subscriber's transaction counts and first and last transaction dates.

    The state store holds one fixed-size row per subscriber, and batches are partially aggregated
    before the shuffle, so hot keys do not cause skew.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(UpsertTable(spark, folder, ["msno"]))

    def changes(self, stream: DataFrame) -> DataFrame:
        return summarise_payments(dated_payments(stream), fields=COUNTERS)

    def take_in(self, batch: DataFrame) -> None:
        self.table.upsert(batch)

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            "msno",
            "trans_all_time",
            "trans_cancel_time",
            "is_auto_renew_count",
            "try_divide(trans_cancel_time, trans_all_time) AS cancel_freq",
            "first_date",
            "last_date",
            "last_cancel_date",
        )


class RecentChangeTracker(StreamingTableWriter):
    """Tracks each subscriber's latest plan attributes and changes in the last three transactions.

    The table stores those three rows, ordered by date and ``seq``. A late-arriving row is inserted
    in order, or dropped if it is older than all three.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(UpsertTable(spark, folder, ["msno"]))

    def changes(self, stream: DataFrame) -> DataFrame:
        return dated_payments(stream).select("msno", *PAYMENT_ORDER, *PLAN_ATTRIBUTES)

    def read(self) -> DataFrame:
        def build_change_flag(attr: str) -> str:
            differs = f"(row.{attr} = recent[0].{attr}) IS NOT TRUE"
            return f"int(size(recent) > 1 AND exists(recent, row -> {differs}))"

        return self.table.read().selectExpr(
            "msno",
            "recent[0].seq AS latest_seq",
            "recent[0].transaction_date AS latest_date",
            *(
                f"coalesce(recent[0].{attr}, 0) AS latest_{attr}"
                for attr in PLAN_ATTRIBUTES
            ),
            *(
                f"{build_change_flag(attr)} AS last_{attr}_123_exist_change"
                for attr in PLAN_ATTRIBUTES
            ),
        )

    def take_in(self, batch: DataFrame) -> None:
        # Spark pushes the row_number limit below the shuffle, so each task shuffles at most three
        # rows for a hot key.
        latest_window = Window.partitionBy("msno").orderBy(*map(F.desc, PAYMENT_ORDER))
        updates_df = (
            batch.withColumn("place", F.row_number().over(latest_window))
            .filter(f"place <= {RECENT_ROWS}")
            .groupBy("msno")
            .agg(
                F.collect_list(F.struct(*PAYMENT_ORDER, *PLAN_ATTRIBUTES)).alias("seen")
            )
        )
        if self.table.latest():
            updates_df = checkpoint(updates_df)
            stored_df = self.table.read(wanted=updates_df.select("msno"))
            updates_df = updates_df.join(stored_df, "msno", "left").withColumn(
                "seen", F.expr("array_union(seen, coalesce(recent, seen))")
            )
        self.table.upsert(
            updates_df.selectExpr(
                "msno", f"slice(sort_array(seen, false), 1, {RECENT_ROWS}) AS recent"
            )
        )
