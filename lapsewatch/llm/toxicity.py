"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

The lexicons behind the features are learned from the labelled examples, so the classifier works
in any language that has labels. Scores depend only on the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.batches import Columns, map_text_batches, flat_map_text_batches
from lapsewatch.llm.rows import temp_column_name
from lapsewatch.llm.toxicity_features import (
    INSULTS,
    SECOND_PERSON,
    Lexicon,
    hash_word_list,
    normalise_words,
    term_hashes,
)
from lapsewatch.llm.words import first_occurrences, ngram_hashes
from lapsewatch.scratch import temporary_tables

THRESHOLD = 0.3
MAX_EXAMPLES = 20_000
MAX_TERMS = 100_000

# Training features use out-of-fold lexicon weights to avoid target leakage.
FOLDS = 8
# Number of folds held out from tree training and used for calibration.
CALIBRATION_FOLDS = 2

# Isotonic calibration has flat regions, so blend in a little of the raw score to break ties.
_RAW_SCORE_WEIGHT = 1e-3
_EXAMPLES_PER_TASK = 10_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier.

    Predicts ``base_rate`` if ``trees`` is None. ``calibration`` is None for very small samples.
    """

    lexicon: Lexicon
    base_rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, name: str = "score") -> DataFrame:
        """Add the probability that each text is toxic, computed without truncating the text.

        Null texts are scored as empty strings, and identical texts get identical scores. All rows
        and columns are preserved, except that an existing ``name`` column is overwritten. Empty
        input gives empty output.
        """
        if self.trees is None:
            return docs.withColumn(name, F.lit(self.base_rate))
        features_col = temp_column_name()
        raw_col = temp_column_name()
        calibrated_col = temp_column_name()
        features_df = map_text_batches(
            docs, self.lexicon.features, f"{features_col} array<double>"
        )
        scored_df = _with_tree_score(features_df, self.trees, features_col, raw_col)
        score = F.col(raw_col)
        if self.calibration is not None:
            calibrator = (
                self.calibration.copy()
                .setFeaturesCol(raw_col)
                .setPredictionCol(calibrated_col)
            )
            scored_df = calibrator.transform(scored_df)
            score = (1 - _RAW_SCORE_WEIGHT) * F.col(
                calibrated_col
            ) + _RAW_SCORE_WEIGHT * score
        return scored_df.withColumn(name, score).drop(
            features_col, raw_col, calibrated_col
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, with their original columns."""
        score_col = temp_column_name()
        return (
            self.score(docs, score_col)
            .where(F.col(score_col) < threshold)
            .drop(score_col)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    insults: Sequence[str] = INSULTS,
    trees: int = 20,
    max_depth: int = 3,
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` labelled documents, sampled by ``doc_id`` hash.

    ``labels`` has columns ``doc_id`` and ``toxic``. Rows with a null id or a label other than 0 or
    1 are ignored. An id with conflicting labels counts as toxic, and an id with several texts uses
    the first in sort order. Unless both classes are present, the model predicts the base rate,
    which is 0 if there are no examples.
    """
    with temporary_tables(docs.sparkSession) as materialise:
        examples = materialise(_sample_training_examples(docs, labels, max_examples))
        is_calibration = F.col("fold") <= CALIBRATION_FOLDS
        class_counts = examples.groupBy(is_calibration, "toxic").count().collect()
        num_examples = sum(count for *_, count in class_counts)
        base_rate = sum(toxic * count for _, toxic, count in class_counts) / max(
            num_examples, 1
        )
        lexicon = _fit_lexicon(examples, base_rate, insults)
        if base_rate in (0, 1):
            return ToxicityModel(lexicon, base_rate)

        features_df = map_text_batches(
            examples, lexicon.features, "features array<double>", "fold"
        )
        # Repartition and sort so that the fit does not depend on the input partitioning.
        sorted_df = (
            materialise(features_df.drop("text"))
            .repartition(num_examples // _EXAMPLES_PER_TASK + 1)
            .sortWithinPartitions("family", "toxic")
        )
        can_calibrate = len(class_counts) == 4
        train_df = sorted_df.where(~is_calibration) if can_calibrate else sorted_df
        classifier = GBTClassifier(
            labelCol="toxic",
            maxIter=trees,
            maxDepth=max_depth,
            stepSize=0.3,
            maxBins=128,
            seed=0,
        )
        gbt_model = classifier.fit(
            train_df.withColumn("features", array_to_vector("features"))
        )
        if not can_calibrate:
            return ToxicityModel(lexicon, base_rate, gbt_model)
        scored_df = _with_tree_score(
            sorted_df.where(is_calibration), gbt_model, "features", "raw"
        )
        calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic").fit(
            scored_df
        )
        return ToxicityModel(lexicon, base_rate, gbt_model, calibration)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return one example per ``family`` and ``toxic`` label, with ``text`` and a 1-based ``fold``.

    ``family`` is the text's MinHash, which near-duplicates usually share. Without deduplication,
    copies of a toxic text would make all its harmless rare words look toxic.
    """
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_df = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated_df = labelled_df.groupBy("doc_id", "toxic").agg(
        F.min("text").alias("text")
    )
    return (
        map_text_batches(deduplicated_df, _compute_minhash, "family long")
        .groupBy("family", "toxic")
        .agg(F.min("text").alias("text"))
        .withColumn("fold", F.pmod("family", F.lit(FOLDS)) + 1)
    )


def _compute_minhash(texts: pa.Array) -> Columns:
    ngrams, offsets = ngram_hashes(texts, 3)
    return [np.minimum.reduceat(ngrams, offsets[:-1]).view(np.int64)]


def _count_terms(texts: pa.Array, folds: pa.Array, labels: pa.Array) -> Columns:
    """Compute each term's document frequency in this batch, per fold and label."""
    words = normalise_words(texts)
    lexicon_hashes = term_hashes(words)
    terms = np.concatenate(lexicon_hashes).view(np.int64)
    text_ids = np.tile(words.texts(), len(lexicon_hashes))
    unique_indices, _ = first_occurrences(terms + text_ids)
    terms = terms[unique_indices]
    text_ids = text_ids[unique_indices]
    folds = folds.to_numpy()[text_ids]
    labels = labels.to_numpy()[text_ids]
    first_indices, group_ids = first_occurrences(terms + 2 * folds + labels)
    return (
        terms[first_indices],
        folds[first_indices],
        labels[first_indices],
        np.bincount(group_ids),
    )


def _fit_lexicon(
    examples: DataFrame, base_rate: float, insults: Sequence[str]
) -> Lexicon:
    """Weight each term by the normalised lift of its toxic rate over the base rate.

    The rate is smoothed with two pseudo-counts at the base rate. A term must occur in at least
    two toxic texts.
    """

    def term_weight(excluded_fold: int) -> Column:
        doc_count = F.when(F.col("fold") != excluded_fold, F.col("texts")).otherwise(0)
        toxic_count = F.sum(doc_count * F.col("toxic"))
        total_count = F.sum(doc_count)
        lift = F.try_divide(
            toxic_count - base_rate * total_count, (total_count + 2) * (1 - base_rate)
        )
        return F.when((toxic_count >= 2) & (lift > 0.4), lift * lift).otherwise(0.0)

    term_counts = flat_map_text_batches(
        examples.select("text", "fold", "toxic").sortWithinPartitions("fold", "toxic"),
        _count_terms,
        "term long, fold long, toxic int, texts long",
        size=2 << 20,
    )
    top_terms = (
        term_counts.groupBy("term")
        .agg(F.array(*map(term_weight, range(FOLDS + 1))).alias("weights"))
        .where(F.array_max("weights") > 0)
        .orderBy(F.desc(F.array_max("weights")), "term")
        .limit(MAX_TERMS)
        .toArrow()
    )
    weights = np.array([*top_terms["weights"].to_pylist(), [0.0] * (FOLDS + 1)])
    terms = pd.Index(top_terms["term"].to_numpy().view(np.uint64))
    return Lexicon(
        hash_word_list(insults), hash_word_list(SECOND_PERSON), terms, weights
    )


def _with_tree_score(
    df: DataFrame, trees: GBTClassificationModel, features_col: str, name: str
) -> DataFrame:
    vector_col = temp_column_name()
    probability_col = temp_column_name()
    model = trees.copy().setFeaturesCol(vector_col).setProbabilityCol(probability_col)
    model = model.setRawPredictionCol("").setPredictionCol("")
    scored_df = model.transform(
        df.withColumn(vector_col, array_to_vector(features_col))
    )
    return scored_df.withColumn(name, vector_to_array(probability_col)[1]).drop(
        vector_col, probability_col
    )
