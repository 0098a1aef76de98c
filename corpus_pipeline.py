"""Pipeline that turns raw documents into the layout of packed training sequences.

Each stage takes the session, the previous stage's output and the input table directory. Every stage
except the last preserves the input columns. Null text is treated as empty, long text is not
truncated, extra columns of any name pass through unchanged, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.corpus import (
    read_table,
    train_toxicity_model,
    build_training_chunks,
)
from lapsewatch.llm.decontamination import drop_contaminated
from lapsewatch.llm.jaccard_join import JaccardJoin
from lapsewatch.llm.packing import pack_chunks
from lapsewatch.llm.substring_dedup import remove_repeated_passages
from lapsewatch.scratch import scratch_table, temporary_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the labelled documents in ``sf_dir``."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including repeated rows, keeping each group's lowest id."""
    return JaccardJoin().keep_one(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents, and drop documents that lose all their words.

    If the ``n_chars`` column exists, it is recomputed for modified documents.
    """
    passthrough_struct = F.struct("*").withField("text", F.lit("")).alias("others")
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", passthrough_struct)
    )
    output_struct = F.col("others").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
            output_struct["n_chars"]
        )
        output_struct = output_struct.withField("n_chars", n_chars)
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return filtered_df.select(output_struct.alias("row")).select("row.*")


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per token chunk, with its assigned sequence and offset in that sequence."""
    return pack_chunks(build_training_chunks(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_quotes),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    with temporary_tables(spark) as materialize:
        for stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return scratch_table(final_stage(spark, docs, sf_dir))
