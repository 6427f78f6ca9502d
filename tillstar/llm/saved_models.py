"""Save and load fitted models, so that later runs can apply them to new documents.

A saved model is a new directory of Parquet tables, on any storage that Spark can access. Data that
grows with the corpus is written by Spark. The small arrays that every task needs are stored as one
row of ``parameters``, in NumPy's format and without pickling. That row is written last, so an
interrupted save cannot be loaded.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import fields
from io import BytesIO

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstar.errors import BadInputError
from tillstar.llm.byte_cnn import ByteNetwork
from tillstar.llm.cells import CELL_SCHEMA
from tillstar.llm.frames import write_table
from tillstar.llm.katz import Discounts, KatzModel, ShardPartitioner
from tillstar.llm.language import LanguageModel
from tillstar.llm.vector_index import IndexLayout, VectorIndex
from tillstar.llm.vocabulary import Vocabulary, WordCounts
from tillstar.sources import files

_LANGUAGE_MODEL = "language model"
_VECTOR_INDEX = "vector index"
_KATZ_MODEL = "Katz model"


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save the model's language labels and network weights."""
    layers = vars(model.network) if model.languages else {}
    _save_parameters(
        spark, path, _LANGUAGE_MODEL, {"languages": model.languages, **layers}
    )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by ``save_language_model``."""
    parameters = _load_parameters(spark, path, _LANGUAGE_MODEL)
    languages = parameters["languages"].tolist()
    layers = (parameters[layer.name] for layer in fields(ByteNetwork))
    return LanguageModel(languages, ByteNetwork(*layers) if languages else None)


def save_index(index: VectorIndex, path: str) -> None:
    """Save the indexed vectors with their centroids and rotation."""
    write_table(index.runs, files.join(path, "runs"))
    _save_parameters(index.runs.sparkSession, path, _VECTOR_INDEX, vars(index.layout))


def load_index(spark: SparkSession, path: str) -> VectorIndex:
    """Load an index written by ``save_index``."""
    layout = IndexLayout(**_load_parameters(spark, path, _VECTOR_INDEX))
    return VectorIndex(layout, _table(spark, path, "runs"))


def save_katz(model: KatzModel, path: str) -> None:
    """Save the partitioned n-gram tables with their vocabulary and discounts."""
    write_table(model.cells, files.join(path, "cells"), partition_by=["kind", "part"])
    write_table(model.vocabulary.words, files.join(path, "words"))
    parameters = {
        **vars(model.vocabulary.counts),
        "word_shards": model.vocabulary.n_shards,
        "shard_tokens": model.placement.shard_tokens,
        "n_parts": model.placement.n_parts,
        "replicas": list(model.placement.replicas.items()),
        "taken": model.discounts.taken,
    }
    _save_parameters(model.cells.sparkSession, path, _KATZ_MODEL, parameters)


def load_katz(spark: SparkSession, path: str) -> KatzModel:
    """Load a model written by ``save_katz``."""
    parameters = _load_parameters(spark, path, _KATZ_MODEL)
    counts = WordCounts(parameters["first_ids"], parameters["counts"])
    replicas = dict(parameters["replicas"].tolist())
    return KatzModel(
        _table(spark, path, "cells", f"{CELL_SCHEMA}, part long"),
        Vocabulary(_table(spark, path, "words"), counts, parameters["word_shards"]),
        ShardPartitioner(
            counts, parameters["shard_tokens"], parameters["n_parts"], replicas
        ),
        Discounts(parameters["taken"], counts),
    )


def _table(
    spark: SparkSession, path: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a saved table. A partitioned table needs ``schema``, as it has no files when empty."""
    df = spark.read.load(files.escape_glob(files.join(path, name)), "parquet", schema)
    return df.select(StructType.fromDDL(schema).names) if schema else df


def _save_parameters(
    spark: SparkSession, path: str, model_type: str, parameters: Mapping[str, ArrayLike]
) -> None:
    np.savez(buffer := BytesIO(), **parameters)
    df = spark.createDataFrame(
        pa.table({"kind": [model_type], "arrays": [buffer.getvalue()]})
    )
    df.write.parquet(files.join(path, "parameters"))


def _load_parameters(
    spark: SparkSession, path: str, model_type: str
) -> dict[str, np.ndarray | int]:
    try:
        row = _table(spark, path, "parameters").first()
    except AnalysisException as error:
        raise BadInputError(f"{path} holds no completely saved {model_type}") from error
    if row.kind != model_type:
        raise BadInputError(f"{path} holds a {row.kind}, not a {model_type}")
    with np.load(BytesIO(row.arrays)) as arrays:
        return {
            name: array if array.ndim else array.item()
            for name, array in arrays.items()
        }
