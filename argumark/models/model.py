"""A rating model: one tokenizer and one or more checkpoints whose scores are blended."""

import hashlib
import json
from collections.abc import Iterable
from dataclasses import astuple, dataclass, replace

import numpy as np

from argumark.models.encoders import Encoder
from argumark.models.tokenizers import Tokenizer
from argumark.models.tokens import TokenBatch
from argumark.schemas import CLASSES, HEAD_CLASSES, MAX_LENGTH


def digest(*parts: object) -> str:
    """Return a short content hash of ``parts``, which may be arrays or JSON-serializable values."""
    serialized = json.dumps(
        parts, default=lambda array: hashlib.sha256(array.tobytes()).hexdigest()
    )
    return hashlib.sha256(serialized.encode()).hexdigest()[:16]


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True, eq=False)
class Head:
    """A linear classifier with one row of ``weights`` and one ``bias`` for each of ``classes``.

    Logits are divided by ``temperature``. ``blend_weight`` is the relative weight of its scores in the ensemble.
    """

    weights: np.ndarray
    bias: np.ndarray
    classes: tuple[str, ...] = HEAD_CLASSES
    temperature: float = 1.0
    blend_weight: float = 1.0

    def __post_init__(self):
        if sorted(self.classes) != sorted(CLASSES) or not len(self.weights) == len(
            self.bias
        ) == len(CLASSES):
            raise ValueError(
                f"A head needs weights and a bias for each of {', '.join(CLASSES)}."
            )

    @property
    def result_order(self) -> list[int]:
        """The head's row index for each class in ``CLASSES``."""
        return [self.classes.index(name) for name in CLASSES]

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        """Return logits in ``CLASSES`` order. Avoids matmul, whose rounding can depend on a row's batch position."""
        logits = (pooled[:, None, :] * self.weights).sum(axis=-1) + self.bias
        return logits[:, self.result_order] / self.temperature


@dataclass(frozen=True, eq=False)
class Checkpoint:
    """An encoder and its classifier head. Without a head it can only produce embeddings."""

    encoder: Encoder
    head: Head | None = None

    def logits(self, inputs: TokenBatch) -> np.ndarray:
        if self.head is None:
            raise ValueError("This checkpoint has no classifier head.")
        return self.head.logits(self.encoder.pool(inputs))

    def scores(self, inputs: TokenBatch) -> np.ndarray:
        return softmax(self.logits(inputs))


@dataclass(frozen=True, eq=False)
class Model:
    """A checkpoint ensemble. ``name`` identifies it in result stores, so another model's scores are never reused."""

    name: str
    tokenizer: Tokenizer
    checkpoints: tuple[Checkpoint, ...]
    max_length: int = MAX_LENGTH

    def __post_init__(self):
        if not self.checkpoints:
            raise ValueError("A model needs at least one checkpoint.")
        if self.max_length < 3:
            raise ValueError(
                "max_length must leave room for a token between the two special ones."
            )

    def folds(self, *indices: int) -> "Model":
        """Return a model containing only the checkpoints at ``indices``."""
        name = f"{self.name}/{'+'.join(map(str, indices))}"
        return replace(
            self,
            name=name,
            checkpoints=tuple(self.checkpoints[index] for index in indices),
        )

    def with_heads(self, heads: Iterable[Head]) -> "Model":
        """Return a copy with the same encoders and the given heads, one per checkpoint."""
        checkpoints = tuple(
            replace(ckpt, head=head)
            for ckpt, head in zip(self.checkpoints, heads, strict=True)
        )
        name = digest(
            self.name, [astuple(checkpoint.head) for checkpoint in checkpoints]
        )
        return replace(self, name=name, checkpoints=checkpoints)

    @property
    def heads(self) -> list[Head]:
        return [checkpoint.head for checkpoint in self.checkpoints]

    @property
    def is_costly(self) -> bool:
        return any(checkpoint.encoder.is_costly for checkpoint in self.checkpoints)

    @property
    def blend(self) -> np.ndarray:
        """The normalized blend weight of each checkpoint."""
        weights = np.array([head.blend_weight for head in self.heads])
        return (
            weights / weights.sum()
            if weights.any()
            else np.full(len(weights), 1 / len(weights))
        )

    def scores(self, inputs: TokenBatch) -> np.ndarray:
        """Return the weighted average of the checkpoints' probabilities (not logits), in ``CLASSES`` order."""
        return sum(
            weight * ckpt.scores(inputs)
            for weight, ckpt in zip(self.blend, self.checkpoints, strict=True)
        )
