"""Table readers, holdout splits and tokenizer settings shared by the jobs and the pipeline."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.packing import SEQUENCE_TOKENS
from lapsewatch.llm.tokens import tokenize_into_chunks, resolve_tokenizer_path
from lapsewatch.llm.toxicity import ToxicityModel, fit_toxicity

TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


class Holdout(NamedTuple):
    """A holdout split of rows where ``crc32(doc_id) % folds == remainder``, excluding null ids."""

    folds: int
    remainder: int

    @property
    def holds_row(self) -> Column:
        return (F.crc32(F.col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.remainder
        )


LANGUAGE_MODEL_HOLDOUT = Holdout(folds=5, remainder=1)
TOXICITY_HOLDOUT = Holdout(folds=4, remainder=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the classifier on the documents and labels in ``data_dir``, excluding the holdout."""
    labels = read_table(spark, data_dir, "labels").filter(~TOXICITY_HOLDOUT.holds_row)
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def build_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize the documents into chunks, replacing each chunk's token ids with a checksum."""
    chunks = tokenize_into_chunks(
        docs,
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        EOS_TOKEN_ID,
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
