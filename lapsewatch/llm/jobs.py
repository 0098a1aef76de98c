"""End-to-end jobs over a directory of tables. Each applies one operator and reports on every row.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``benchmark`` (item_id,
text) and ``pages`` (page_id, url), each stored as ``<name>.parquet``. Reports contain checksums
instead of large results, so that two runs are cheap to compare. Each ``.sql`` file in this
directory defines the expected result of the job with the same name in plain DuckDB SQL.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.corpus import (
    LANGUAGE_MODEL_HOLDOUT,
    TOXICITY_HOLDOUT,
    read_table,
    train_toxicity_model,
    build_training_chunks,
)
from lapsewatch.llm.decontamination import mark_contamination
from lapsewatch.llm.jaccard_join import JaccardJoin
from lapsewatch.llm.language_model import fit_language_model
from lapsewatch.llm.license_templates import PHRASES
from lapsewatch.llm.licenses import scan_licenses
from lapsewatch.llm.packing import pack_chunks
from lapsewatch.llm.rows import text_or_empty
from lapsewatch.llm.sharding import assign_shards, build_uniform_shards, shard_for_key
from lapsewatch.llm.substring_dedup import remove_repeated_passages
from lapsewatch.llm.toxicity import THRESHOLD
from lapsewatch.llm.url_filter import apply_url_rules
from lapsewatch.scratch import create_small_df


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a hidden Markov model trained on 80% of the documents."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = LANGUAGE_MODEL_HOLDOUT.holds_row
    model = fit_language_model(docs_df.filter(~is_held_out))
    return model.score(docs_df).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def shard_assignments(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard by id and a slot, and report its shard if one more is added.

    A region has four shards. If ``shards`` is a multiple of four, documents move only to the new one.
    """
    sized_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    scaled_out_shard = shard_for_key(F.col("doc_id"), build_uniform_shards(shards + 1))
    return assign_shards(sized_df, build_uniform_shards(shards)).withColumn(
        "grown_shard", scaled_out_shard
    )


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return each document's near-duplicate class and the number of documents similar to it."""
    return JaccardJoin(threshold).classes(read_table(spark, data_dir, "documents"))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier text, and checksum the rest."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty(), r"\s\s+|[\x09-\x0D]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Score every document for toxicity, holding out 25% of the labels for evaluation."""
    scored_df = train_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scored_df.select(
        "doc_id",
        TOXICITY_HOLDOUT.holds_row.alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    allow: tuple[str, ...] = ("org/", "com/fr/"),
    block: tuple[str, ...] = ("example.org/es/", "example.org/en/1", "com/de/"),
) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL. Unmatched pages are allowed."""
    rule_rows = [(rule, "allow") for rule in allow] + [
        (rule, "block") for rule in block
    ]
    rules_df = create_small_df(spark, rule_rows, "rule string, verdict string")
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages_df, rules_df).drop("url")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and checksum the matched item ids."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return mark_contamination(docs_df, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the tokens of all documents into training sequences, returning one row per piece."""
    return pack_chunks(
        build_training_chunks(read_table(spark, data_dir, "documents"), tokenizer_dir)
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses in each document. ``score`` is the coverage of its best match, or 0.

    The base columns count and locate only exact short-phrase matches, which are the most reliable.
    """

    def join_labels(column_name: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{column_name}.label")), ",")

    scanned_df = scan_licenses(read_table(spark, data_dir, "documents"))
    phrase_matches = F.filter(
        "licenses", lambda match: match["template"] < len(PHRASES)
    )
    return scanned_df.withColumn("base", phrase_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        join_labels("base").alias("base_labels"),
        join_labels("licenses").alias("labels"),
        F.coalesce(F.array_max("licenses.coverage"), F.lit(0.0)).alias("score"),
    )
