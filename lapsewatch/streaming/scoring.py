"""Model scoring for a stream of subscriber keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.features.cohorts import UNKNOWN
from lapsewatch.models.cohort_models import CohortModels
from lapsewatch.operators.skew import apply_bloom_filter
from lapsewatch.scratch import temporary_tables
from lapsewatch.sources.saved import UpsertTable
from lapsewatch.streaming.follower import StreamingTableWriter

KEY_BUCKETS = 16_384
_KEY_BUCKET = f"pmod(hash(msno), {KEY_BUCKETS})"


def cluster_by_key_bucket(matrix: DataFrame) -> DataFrame:
    """Add and sort by ``key_bucket`` so that lookups of a few buckets skip most Parquet row groups."""
    bucketed_df = matrix.withColumn("key_bucket", F.expr(_KEY_BUCKET))
    return bucketed_df.repartitionByRange("key_bucket").sortWithinPartitions(
        "key_bucket"
    )


class StreamingScorer(StreamingTableWriter):
    """Upserts a prediction for each incoming key, using fitted models and one snapshot's features.

    Keys missing from the snapshot are scored as the unknown cohort. Repeated keys keep one row.
    The feature ``matrix`` must be prepared with :func:`cluster_by_key_bucket`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, models: CohortModels, matrix: DataFrame
    ):
        super().__init__(UpsertTable(spark, folder, ["msno"]))
        self.models = models
        self.matrix = matrix

    def changes(self, stream: DataFrame) -> DataFrame:
        return stream.select("msno")

    def take_in(self, batch: DataFrame) -> None:
        with temporary_tables(self.table.spark) as materialise:
            keys_df = materialise(batch.distinct())
            buckets = keys_df.selectExpr(_KEY_BUCKET).distinct().collect()
            bucket_literals = ", ".join(
                ["NULL", *(str(bucket) for (bucket,) in buckets)]
            )
            # Without the Bloom filter, the left join would shuffle every row in these buckets.
            features_df = apply_bloom_filter(
                self.matrix.filter(f"key_bucket IN ({bucket_literals})"), keys_df
            )
            scoring_df = keys_df.join(features_df, "msno", "left").fillna(
                UNKNOWN, ["cohort"]
            )
            self.table.upsert(
                self.models.score(scoring_df).select("msno", "cohort", "score")
            )
