"""Encoders that map model inputs to one hidden state per token."""

from abc import ABC, abstractmethod

import numpy as np
from pyspark.sql import SparkSession

from argumark.models.tokens import TokenBatch


class Encoder(ABC):
    """Base class for encoders. Subclasses must implement ``states`` and be picklable."""

    # Whether encoding an input takes far longer than shuffling it, so that balancing partitions is worth the cost.
    is_costly = False

    def __init__(self, width: int, batch_size: int):
        self.width = width
        self.batch_size = batch_size

    @abstractmethod
    def states(self, inputs: TokenBatch) -> np.ndarray:
        """Return unpadded hidden states of shape ``(width, len(inputs.ids))`` for at most ``batch_size`` inputs."""

    def ship(self, spark: SparkSession) -> None:
        """Distribute the encoder's files to the executors before a job uses it. A no-op by default."""

    def pool(self, inputs: TokenBatch) -> np.ndarray:
        """Mean-pool the hidden states into one row per input."""
        pooled = np.empty((len(inputs), self.width))
        for rows, chunk in inputs.chunks(self.batch_size):
            pooled[rows] = chunk.mean(self.states(chunk)).T
        return pooled


class EmbeddingEncoder(Encoder):
    """A lightweight encoder whose hidden states are tanh(token embedding + mean embedding of the sequence)."""

    def __init__(
        self, token_ids: np.ndarray, embeddings: np.ndarray, batch_size: int = 64
    ):
        """``token_ids`` must be sorted in ascending order, with one row of ``embeddings`` per id."""
        super().__init__(embeddings.shape[1], batch_size)
        self.token_ids = token_ids
        self.embeddings = np.asfortranarray(embeddings, np.float64)
        self._ids_are_rows = token_ids[0] == 0 and token_ids[-1] == len(token_ids) - 1

    def rows_of(self, ids: np.ndarray) -> np.ndarray:
        """Return the row index in ``embeddings`` for each token id."""
        return (
            ids.astype(np.intp)
            if self._ids_are_rows
            else np.searchsorted(self.token_ids, ids)
        )

    def states(self, inputs: TokenBatch) -> np.ndarray:
        rows = self.rows_of(inputs.ids)
        states = np.empty((self.width, len(rows)))
        # Processing one dimension at a time keeps the data in the CPU cache, which halves the runtime.
        for dimension, state in zip(self.embeddings.T, states, strict=True):
            dimension.take(rows, out=state, mode="clip")
            state += inputs.spread(inputs.mean(state))
            np.tanh(state, out=state)
        return states
