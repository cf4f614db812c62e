"""Save and load models as two tables in a folder: ``model_tokens`` and ``model_heads``."""

from collections.abc import Sequence
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from argumark.models.encoders import EmbeddingEncoder
from argumark.models.model import Checkpoint, Head, Model, digest
from argumark.models.tokenizers import WordTokenizer
from argumark.schemas import HEAD_CLASSES, MAX_LENGTH, TABLES
from argumark.session import collect_bounded
from argumark.sources.outputs import Output
from argumark.sources.tables import read_table, table_path

# A model is sent to every executor, so size limits are enforced at load time.
MAX_VOCABULARY = 500_000
MAX_CHECKPOINTS = 32
MAX_MODEL_BYTES = 1 << 30


def load_model(
    spark: SparkSession,
    folder: str,
    *,
    with_heads: bool = True,
    tokenizer: type[WordTokenizer] = WordTokenizer,
    max_length: int = MAX_LENGTH,
) -> Model:
    """Load all checkpoints from ``folder``. The model's name is a digest of its content."""
    tokens = collect_bounded(
        read_table(spark, folder, "model_tokens"), MAX_VOCABULARY, "The vocabulary"
    )
    if tokens.nbytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"The model in {folder} is larger than {MAX_MODEL_BYTES:,} bytes."
        )
    tokens = tokens.sort_by("token_id")
    ids = tokens["token_id"].to_numpy()
    vocabulary = dict(zip(tokens["piece"].to_pylist(), ids.tolist(), strict=True))
    vectors = tokens["embeddings"].combine_chunks().flatten()
    embeddings = (
        vectors.flatten().to_numpy().reshape(len(ids), len(vectors) // len(ids), -1)
    )
    checkpoints = tuple(
        Checkpoint(EmbeddingEncoder(ids, table)) for table in embeddings.swapaxes(0, 1)
    )
    name = digest(embeddings, vocabulary, tokenizer.__name__, max_length)
    model = Model(name, tokenizer(vocabulary), checkpoints, max_length)
    return model.with_heads(read_heads(spark, folder)) if with_heads else model


def read_heads(spark: SparkSession, folder: str) -> list[Head]:
    """Read the classifier heads from ``folder``, ordered by fold."""
    table = collect_bounded(
        read_table(spark, folder, "model_heads"), MAX_CHECKPOINTS, "The table of heads"
    )
    return [
        Head(
            np.array(row["weights"]),
            np.array(row["bias"]),
            tuple(row["classes"] or HEAD_CLASSES),
            row["temperature"] or 1.0,
            1.0 if row["blend_weight"] is None else row["blend_weight"],
        )
        for row in table.sort_by("fold").to_pylist()
    ]


def save_model(model: Model, output: Output) -> str:
    """Save ``model`` as a new version of ``output`` and return the folder to pass to ``load_model``.

    Encoders that are not embedding tables keep their own files. Only their heads are saved; see ``read_heads``.
    """

    def write_tables(folder: str) -> None:
        tables = {"model_heads": _build_head_table(model.heads)}
        if all(
            isinstance(checkpoint.encoder, EmbeddingEncoder)
            for checkpoint in model.checkpoints
        ):
            tables["model_tokens"] = _build_token_table(model)
        for name, table in tables.items():
            output.spark.createDataFrame(table, TABLES[name]).coalesce(1).write.parquet(
                table_path(folder, name)
            )

    return output.commit(write_tables)


def to_storage_precision(values: np.ndarray) -> np.ndarray:
    """Round ``values`` to the float32 precision of the model tables, so that a reloaded model scores identically."""
    return values.astype(np.float32).astype(np.float64)


def _build_head_table(heads: Sequence[Head]) -> pa.Table:
    rows = [
        {
            "fold": fold,
            **asdict(head),
            "weights": head.weights.tolist(),
            "bias": head.bias.tolist(),
        }
        for fold, head in enumerate(heads)
    ]
    return pa.Table.from_pylist(rows)


def _build_token_table(model: Model) -> pa.Table:
    pieces, ids = zip(
        *sorted(model.tokenizer.vocabulary.items(), key=lambda item: item[1]),
        strict=True,
    )
    embeddings = np.stack(
        [checkpoint.encoder.embeddings for checkpoint in model.checkpoints], axis=1
    )
    return pa.table(
        {"token_id": ids, "piece": pieces, "embeddings": embeddings.tolist()}
    )
