"""Gradient-boosted trees over named feature columns, with early stopping."""

import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.draws import DEFAULT_SEED
from lapsewatch.functions.vectors import feature_vector, unpivot_features
from lapsewatch.models.tree_scores import churn_probability
from lapsewatch.operators.sampling import ClassCounts
from lapsewatch.scratch import get_checkpoint_dir
from lapsewatch.sources.folders import read_json, write_note

ROWS_PER_PARTITION = 250_000
MAX_SMALL_PARTITIONS = 8


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting and early stopping.

    ``patience`` is the number of consecutive rounds without a better holdout loss before stopping.
    Missing values are imputed as 0, unless ``keep_missing`` lets the trees distinguish them from
    any number.
    """

    rounds: int
    rate: float
    depth: int
    min_leaf_rows: int
    row_share: float = 1.0
    feature_share: float = 1.0
    patience: int = 2
    keep_missing: bool = False

    def __post_init__(self):
        counts = self.rounds, self.depth, self.min_leaf_rows, self.patience
        fractions = self.rate, self.row_share, self.feature_share
        if min(counts) < 1 or not all(0 < fraction <= 1 for fraction in fractions):
            raise ValueError(
                f"counts must be positive, and the rate and shares in (0, 1]: {self}"
            )


@dataclass(frozen=True)
class BoostedModel:
    """A GBT model and its ordered feature names. Predicts ``base_rate`` if ``trees`` is None.

    The input vector holds ``features``, then a missing-value indicator per ``flagged`` feature.
    """

    features: tuple[str, ...]
    base_rate: float
    trees: GBTClassificationModel | None = None
    flagged: tuple[str, ...] = ()

    @property
    def rounds(self) -> int:
        return self.trees.getNumTrees if self.trees else 0

    @property
    def depth(self) -> int | None:
        return max(tree.depth for tree in self.trees.trees) if self.trees else None

    def score(
        self,
        rows: DataFrame,
        name: str = "score",
        nulls_as_zero: bool = False,
        wanted: str = "true",
    ) -> DataFrame:
        """Add the churn probability for rows that match the SQL predicate ``wanted``.

        ``rows`` may be a streaming DataFrame. With ``nulls_as_zero``, missing values are treated
        as 0 even if the model was trained to distinguish them.
        """
        if not self.trees:
            return rows.withColumn(name, F.when(F.expr(wanted), self.base_rate))
        probability = churn_probability(
            self.trees, self.features, self.flagged, nulls_as_zero, wanted
        )
        return rows.withColumn(name, probability)

    def losses(self, labelled: DataFrame) -> list[float]:
        """Return the log loss after each round, or an empty list if there are no trees or rows."""
        if not self.trees or labelled.isEmpty():
            return []
        # MLlib's logistic loss is twice the natural-log loss.
        mllib_losses = self.trees.evaluateEachIteration(
            _to_training_examples(labelled, self.features, self.flagged)
        )
        return [loss / 2 for loss in mllib_losses]

    def first_rounds(self, rounds: int) -> "BoostedModel":
        """Return the model truncated to its first ``rounds`` trees, without refitting."""
        if rounds >= self.rounds:
            return self
        # PySpark cannot build a model from existing trees, so use the public JVM constructor.
        jvm = SparkSession.active()._jvm
        java_model = self.trees._java_obj
        truncated = jvm.org.apache.spark.ml.classification.GBTClassificationModel(
            java_model.uid(),
            java_model.trees()[:rounds],
            java_model.treeWeights()[:rounds],
        )
        # copy() transfers the column name params to the JVM, which needs them to compute losses.
        return replace(
            self, trees=self.trees._copyValues(GBTClassificationModel(truncated)).copy()
        )

    def split_counts(self) -> Counter[str]:
        """Count the splits on each feature. MLlib's feature importances measure gain instead."""
        debug_string = self.trees.toDebugString if self.trees else ""
        feature_indices = re.findall(r"If \(feature (\d+)", debug_string)
        input_names = self.features + self.flagged
        return Counter(input_names[int(index)] for index in feature_indices)

    def save(self, spark: SparkSession, folder: str) -> None:
        if self.trees:
            self.trees.save(f"{folder}/trees")
        metadata = {
            "features": self.features,
            "base_rate": self.base_rate,
            "rounds": self.rounds,
        }
        write_note(spark, f"{folder}/model.json", metadata | {"flagged": self.flagged})

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BoostedModel":
        metadata = read_json(spark, f"{folder}/model.json")
        trees = (
            GBTClassificationModel.load(f"{folder}/trees")
            if metadata["rounds"]
            else None
        )
        features = tuple(metadata["features"])
        flagged = tuple(metadata.get("flagged", ()))
        return cls(features, metadata["base_rate"], trees, flagged)


def classifier_for(settings: BoostingParams, seed: int) -> GBTClassifier:
    return GBTClassifier(
        featuresCol="_vector",
        labelCol="is_churn",
        maxIter=settings.rounds,
        stepSize=settings.rate,
        maxDepth=settings.depth,
        minInstancesPerNode=settings.min_leaf_rows,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.feature_share)),
        seed=seed,
    )


def grow_trees(
    labelled: DataFrame,
    features: Sequence[str],
    settings: BoostingParams,
    seed: int = DEFAULT_SEED,
) -> BoostedModel:
    """Fit all rounds. Return a base-rate model if a class is absent or there are no features."""
    counts = ClassCounts.of(labelled)
    if not (counts.stayers and counts.churners and features):
        return BoostedModel(tuple(features), counts.churn_rate)
    get_checkpoint_dir(labelled.sparkSession)
    # MLlib samples rows by position, so partitioning and row order must be deterministic.
    partitioned_df = labelled.repartition(_choose_partition_count(counts.total), "msno")
    flagged = (
        _find_features_with_nulls(labelled, features) if settings.keep_missing else ()
    )
    examples = _to_training_examples(
        partitioned_df.sortWithinPartitions("msno"), features, flagged
    )
    trees = classifier_for(settings, seed).fit(_with_shared_shuffle(examples))
    return BoostedModel(tuple(features), counts.churn_rate, trees, flagged)


def find_early_stopping_rounds(
    losses: Sequence[float], patience: int
) -> tuple[int, int]:
    """Return the 0-based best and last rounds under early stopping with the given ``patience``."""
    best_round = 0
    for current_round, loss in enumerate(losses):
        if loss < losses[best_round]:
            best_round = current_round
        elif current_round - best_round >= patience:
            return best_round, current_round
    return best_round, len(losses) - 1


def fit_boosted_trees(
    train_df: DataFrame,
    holdout_df: DataFrame | None,
    features: Sequence[str],
    settings: BoostingParams,
    seed: int = DEFAULT_SEED,
) -> BoostedModel:
    """Fit a model and truncate it to the best round found by early stopping on ``holdout_df``.

    MLlib's early stopping has no patience setting, so all rounds are fitted and the extra trees
    are dropped. Later trees never change earlier ones, so this is equivalent to stopping early.
    """
    model = grow_trees(train_df, features, settings, seed)
    losses = [] if holdout_df is None else model.losses(holdout_df)
    best_round, _ = find_early_stopping_rounds(losses, settings.patience)
    return model.first_rounds(best_round + 1) if losses else model


def _to_training_examples(
    labelled: DataFrame, features: Sequence[str], flagged: Sequence[str]
) -> DataFrame:
    return labelled.select(
        "is_churn", feature_vector(features, flagged).alias("_vector")
    )


def _with_shared_shuffle(rows: DataFrame) -> DataFrame:
    """Rebuild the DataFrame from its JVM RDD so that all consumers reuse the same shuffle output.

    Row order is preserved. MLlib plans its input twice. Caching would store a second, larger copy
    alongside MLlib's own, and PySpark's ``rdd`` would serialise every row through Python.
    """
    spark, jdf = rows.sparkSession, rows._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def _find_features_with_nulls(
    rows: DataFrame, features: Sequence[str]
) -> tuple[str, ...]:
    null_indices = (
        unpivot_features(rows, features)
        .filter("value IS NULL")
        .select("place")
        .distinct()
    )
    return tuple(features[index] for (index,) in sorted(null_indices.collect()))


def _choose_partition_count(rows: int) -> int:
    """Choose a partition count from the row count alone, so sampling is the same on any cluster.

    For every node of every tree, each partition shuffles a histogram of all features, however few
    rows it holds. The count therefore scales with the square root of the row count only up to
    ``MAX_SMALL_PARTITIONS``. Beyond that, partitions are added only to stay within
    ``ROWS_PER_PARTITION``.
    """
    sqrt_partitions = 2 ** round(math.log2(max(rows / 1000, 1)) / 2)
    return max(
        min(sqrt_partitions, MAX_SMALL_PARTITIONS), math.ceil(rows / ROWS_PER_PARTITION)
    )
