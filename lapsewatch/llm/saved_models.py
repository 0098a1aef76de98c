"""Save and load fitted models so that later batches of text are scored consistently.

Each model is written to a new folder on any file system Spark supports; an existing model is never
overwritten. Its arrays, whose size is bounded during fitting, are stored as Parquet tables. The
metadata file ``model.json`` is written last, so an interrupted save cannot be loaded.
"""

from collections.abc import Mapping
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import SparkSession

from lapsewatch.llm.hidden_markov import HiddenMarkov
from lapsewatch.llm.language_model import LanguageModel, Vocabulary
from lapsewatch.llm.toxicity import ToxicityModel
from lapsewatch.llm.toxicity_features import FEATURES, Lexicon
from lapsewatch.sources.folders import exists, read_json, write_note

_METADATA_FILE = "model.json"

_TERM_LISTS = ("insults", "second_person", "terms")
_SUBMODEL_CLASSES = {
    "trees": GBTClassificationModel,
    "calibration": IsotonicRegressionModel,
}
_CORPUS_SIZE_FIELDS = ("texts", "tokens", "distinct_tokens")


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, folder: str) -> None:
    """Save the lexicon and base rate, plus the tree and calibration submodels if present."""
    arrays = {name: _to_signed(getattr(model.lexicon, name)) for name in _TERM_LISTS}
    shapes = _write_arrays(spark, folder, arrays | {"weights": model.lexicon.weights})
    submodel_names = [
        name for name in _SUBMODEL_CLASSES if getattr(model, name) is not None
    ]
    for name in submodel_names:
        getattr(model, name).save(f"{folder}/{name}")
    metadata = {
        "base_rate": model.base_rate,
        "features": list(FEATURES),
        "parts": submodel_names,
    }
    write_note(
        spark,
        f"{folder}/{_METADATA_FILE}",
        metadata | {"kind": "toxicity", "shapes": shapes},
    )


def load_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """A classifier that scores as the saved one did. One fitted on other features is refused."""
    metadata, arrays = _read_model_data(spark, folder, "toxicity")
    if metadata["features"] != list(FEATURES):
        raise ValueError(
            f"the model in {folder} was fitted on other features; fit it again"
        )
    lexicon = Lexicon(
        *(_to_unsigned_index(arrays[name]) for name in _TERM_LISTS), arrays["weights"]
    )
    submodels = {
        name: _SUBMODEL_CLASSES[name].load(f"{folder}/{name}")
        for name in metadata["parts"]
    }
    return ToxicityModel(lexicon, metadata["base_rate"], **submodels)


def save_language_model(spark: SparkSession, model: LanguageModel, folder: str) -> None:
    """Save the HMM and all word counts. Rare-word counts are never collected to the driver."""
    vocabulary = model.vocabulary
    arrays = {
        "hashes": _to_signed(vocabulary.hashes),
        "counts": vocabulary.counts,
        "mass": vocabulary.mass,
    }
    shapes = _write_arrays(spark, folder, arrays | model.chain._asdict())
    model.rare_words.write.parquet(f"{folder}/rare_words")
    metadata = {name: getattr(model, name) for name in _CORPUS_SIZE_FIELDS}
    write_note(
        spark,
        f"{folder}/{_METADATA_FILE}",
        metadata | {"kind": "language", "shapes": shapes},
    )


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a saved language model. It reads rare-word counts from ``folder`` whenever it scores."""
    metadata, arrays = _read_model_data(spark, folder, "language")
    return LanguageModel(
        HiddenMarkov(*(arrays[name] for name in HiddenMarkov._fields)),
        Vocabulary(
            _to_unsigned_index(arrays["hashes"]), arrays["counts"], arrays["mass"]
        ),
        spark.read.parquet(f"{folder}/rare_words"),
        **{name: metadata[name] for name in _CORPUS_SIZE_FIELDS},
    )


def _to_signed(hashes: pd.Index) -> np.ndarray:
    """Reinterpret uint64 hashes as int64, since Spark has no unsigned types."""
    return hashes.to_numpy().view(np.int64)


def _to_unsigned_index(values: np.ndarray) -> pd.Index:
    return pd.Index(values.view(np.uint64))


def _write_arrays(
    spark: SparkSession, folder: str, arrays: Mapping[str, np.ndarray]
) -> dict[str, tuple[int, ...]]:
    """Write each array as a Parquet table with one row per element, and return the array shapes."""
    for name, values in arrays.items():
        table = pa.table({"place": np.arange(values.size), "value": values.ravel()})
        spark.createDataFrame(table).write.parquet(f"{folder}/{name}")
    return {name: values.shape for name, values in arrays.items()}


def _read_model_data(
    spark: SparkSession, folder: str, kind: str
) -> tuple[dict[str, Any], dict[str, np.ndarray]]:
    path = f"{folder}/{_METADATA_FILE}"
    metadata = read_json(spark, path) if exists(spark, path) else {}
    if metadata.get("kind") != kind:
        raise ValueError(f"{folder} holds no finished {kind} model")
    arrays = {}
    for name, shape in metadata["shapes"].items():
        table = spark.read.parquet(f"{folder}/{name}").toArrow()
        arrays[name] = table.sort_by("place")["value"].to_numpy().reshape(shape)
    return metadata, arrays
