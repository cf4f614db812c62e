"""A batch of token sequences, stored as a flat array to avoid padding overhead."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from argumark.functions.arrow import lengths_to_offsets


@dataclass(frozen=True)
class TokenBatch:
    """A ragged batch: ``ids`` holds the concatenated sequences and ``lengths`` their token counts."""

    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def from_lists(cls, sequences: Sequence[Sequence[int]]) -> "TokenBatch":
        lists = pa.array(sequences, pa.list_(pa.int64()))
        return cls(lists.flatten().to_numpy(), lists.value_lengths().to_numpy())

    @classmethod
    def unpack(cls, packed: pa.BinaryArray, dtype: np.dtype) -> "TokenBatch":
        """Deserialize a batch produced by ``pack``."""
        lengths = pc.binary_length(packed).to_numpy() // dtype.itemsize
        _, offsets, data = packed.buffers()
        start = np.frombuffer(offsets, np.int32)[packed.offset]
        return cls(
            np.frombuffer(data, dtype, count=lengths.sum(), offset=start), lengths
        )

    def __len__(self) -> int:
        return len(self.lengths)

    @cached_property
    def offsets(self) -> np.ndarray:
        return lengths_to_offsets(self.lengths)

    def pack(self, dtype: np.dtype) -> pa.BinaryArray:
        """Serialize each sequence to a compact byte string that Spark can shuffle and slice."""
        offsets = pa.array(self.offsets * dtype.itemsize, pa.int32())
        data = pa.py_buffer(np.ascontiguousarray(self.ids, dtype))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets.buffers()[1], data]
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets, self.ids.astype(np.int64))

    def padded(
        self, pad_id: int, width: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return id and attention mask matrices, padded to ``width`` or by default to the longest sequence."""
        mask = np.arange(width or self.lengths.max()) < self.lengths[:, None]
        ids = np.full(mask.shape, pad_id, np.int64)
        ids[mask] = self.ids
        return ids, mask.astype(np.int64)

    def distinct(self) -> tuple["TokenBatch", pa.Array]:
        """Return the deduplicated batch and the index of each original sequence in it."""
        encoded = self.pack(self.ids.dtype).dictionary_encode()
        return TokenBatch.unpack(encoded.dictionary, self.ids.dtype), encoded.indices

    def select(self, mask: np.ndarray) -> "TokenBatch":
        """Filter the sequences with a boolean ``mask``."""
        return TokenBatch(self.ids[self.spread(mask)], self.lengths[mask])

    def chunks(self, size: int) -> Iterator[tuple[slice, "TokenBatch"]]:
        """Yield consecutive batches of up to ``size`` sequences, each with its row slice in this batch."""
        for start in range(0, len(self), size):
            rows = slice(start, min(start + size, len(self)))
            yield rows, TokenBatch(
                self.ids[self.offsets[rows.start] : self.offsets[rows.stop]],
                self.lengths[rows],
            )

    def spread(self, per_sequence: np.ndarray) -> np.ndarray:
        """Repeat each sequence's value once per token, along the last axis."""
        return np.repeat(per_sequence, self.lengths, axis=-1)

    def mean(self, per_token: np.ndarray) -> np.ndarray:
        """Return the mean of each sequence along the last axis. Sequences must be non-empty."""
        return (
            np.add.reduceat(per_token, self.offsets[:-1], axis=-1, dtype=np.float64)
            / self.lengths
        )

    def count(self, token_id: int) -> np.ndarray:
        """Count the occurrences of ``token_id`` in each sequence."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.ids == token_id), self.offsets)
        )
