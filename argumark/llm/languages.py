"""Language identification using averaged hashed subword embeddings and a linear softmax classifier.

The model follows Joulin et al., 2017, "Bag of Tricks for Efficient Text Classification". It is trained by stochastic
gradient descent on a bounded sample, then applied to full texts in a single scan with no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import islice, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from argumark.llm.batches import per_text
from argumark.llm.rows import with_struct_fields, whole_text
from argumark.llm.sampling import sample_texts

UNDETERMINED = "und"

_BUCKET_BITS = 17
_EMBEDDING_DIM = 16
_MAX_SUBWORD_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BLOCK_CHARS = 1 << 16
_LETTER_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
# Train and calibrate on excerpts in this length range so that short texts also get well-calibrated scores.
_EXCERPT_CHARS = 24, 4_000
_CALIBRATION_EXCERPTS = 1_000
_RESULT_TYPE = pa.struct(
    {
        "best_lang": pa.string(),
        "score": pa.float64(),
        "rejected": pa.bool_(),
        "language": pa.string(),
    }
)

# A text's code points and its language index.
Example = tuple[np.ndarray, int]


@dataclass(frozen=True)
class LanguageModel:
    """A linear classifier whose logits over ``languages`` are ``mean(embeddings[subwords]) @ head``.

    Calibration scales the logits by ``sharpness * n_subwords ** growth``, since a mean over more subwords is more
    reliable. Predictions that score below ``threshold`` are rejected.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    head: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    threshold: float = 0.0

    def logits(self, chars: np.ndarray) -> tuple[np.ndarray, int]:
        """Return a text's uncalibrated logits and its subword count."""
        total, count = np.zeros(len(self.head)), 0
        for start in range(0, len(chars), _BLOCK_CHARS):
            buckets = _hash_subwords(
                chars[start : start + _BLOCK_CHARS + _MAX_SUBWORD_LENGTH - 1]
            )
            total += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            count += len(buckets)
        return total / max(count, 1) @ self.head, count

    def probabilities(
        self, logits: np.ndarray, n_subwords: np.ndarray | int
    ) -> np.ndarray:
        capped_count = np.minimum(
            n_subwords, (_MAX_SUBWORD_LENGTH - 1) * _EXCERPT_CHARS[1]
        )
        return _softmax(logits * self.sharpness * capped_count**self.growth)

    def predict(self, text: bytes) -> tuple[str, float, bool, str]:
        if not self.languages or not _has_letter(text):
            return UNDETERMINED, 0.0, True, UNDETERMINED
        scores = self.probabilities(*self.logits(_to_code_points(text)))
        best_lang = self.languages[scores.argmax()]
        rejected = bool(scores.max() < self.threshold)
        return (
            best_lang,
            float(scores.max()),
            rejected,
            UNDETERMINED if rejected else best_lang,
        )


def fit_language_model(
    labelled_docs: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 16 << 20,
    steps_per_language: int = 2_000,
    precision: float = 0.98,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier for ``lang`` on a sample of at most ``max_rows`` texts and ``max_bytes`` bytes.

    The sample is stratified equally by language. A fifth of each language's texts is held out to calibrate the
    scores and select a threshold at which accepted predictions reach the target ``precision``.
    Rows with a null ``lang`` or no letters are ignored; if no rows remain, the model has no languages.
    """
    sample = sample_texts(labelled_docs, col("lang"), max_rows, max_bytes)
    texts_by_lang = {
        lang: [_to_code_points(text) for text in sample[lang] if _has_letter(text)]
        for lang in sample
    }
    texts_by_lang = {lang: texts for lang, texts in texts_by_lang.items() if texts}
    if not texts_by_lang:
        return LanguageModel((), np.zeros((0, 0), np.float32), np.zeros((0, 0)))
    rng = np.random.default_rng(seed)
    train_examples = _sample_excerpts(
        [texts[len(texts) // 5 :] for texts in texts_by_lang.values()], rng
    )
    model = _train(
        tuple(texts_by_lang),
        train_examples,
        steps_per_language * len(texts_by_lang),
        rng,
    )
    holdout_texts = [
        texts[: max(len(texts) // 5, 1)] for texts in texts_by_lang.values()
    ]
    holdout_examples = [
        (chars, label) for label, texts in enumerate(holdout_texts) for chars in texts
    ]
    model = _calibrate(
        model,
        holdout_examples
        + list(islice(_sample_excerpts(holdout_texts, rng), _CALIBRATION_EXCERPTS)),
    )
    return replace(
        model, threshold=_select_threshold(model, holdout_examples, precision)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``best_lang``, its calibrated probability ``score``, ``rejected`` and ``language``, using only the text.

    ``language`` is ``best_lang``, or ``und`` if the prediction is rejected. Ties go to the first language by name.
    Text that is null or has no letters is rejected with ``und`` and a score of 0, as is all text if the model has no
    languages. Each row is scored independently; long texts are averaged block by block, without truncation.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_struct_fields(
        docs,
        per_text(
            "identify_language",
            lambda text: broadcast_model.value.predict(text),
            _RESULT_TYPE,
            whole_text(),
        ),
    )


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode(errors="replace")))


def _to_code_points(text: bytes) -> np.ndarray:
    """Return lowercase code points, with ASCII non-letters replaced by spaces and a space added at each end."""
    normalized = f" {text.translate(_LETTER_BYTES).decode(errors='replace').lower()} "
    return np.frombuffer(normalized.encode("utf-32-le"), np.uint32)


def _hash_subwords(chars: np.ndarray) -> np.ndarray:
    """Return hash buckets for the character n-grams (n >= 2) that start in the first block and stay within a word."""
    in_word = chars != ord(" ")
    hashes = chars * _HASH_MULTIPLIER
    is_subword = in_word[:-1] | in_word[1:]
    buckets = []
    for size in range(2, _MAX_SUBWORD_LENGTH + 1):
        hashes = (hashes[:-1] ^ chars[size - 1 :]) * _HASH_MULTIPLIER
        buckets.append(hashes[:_BLOCK_CHARS].compress(is_subword[:_BLOCK_CHARS]))
        is_subword = is_subword[:-1] & in_word[size - 1 : -1]
    return np.concatenate(buckets) >> np.uint32(32 - _BUCKET_BITS)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


def _sample_excerpts(
    texts_by_lang: Sequence[Sequence[np.ndarray]], rng: np.random.Generator
) -> Iterator[Example]:
    """Yield random excerpts with their language index indefinitely, in round-robin order over the languages."""
    log_min, log_max = np.log(_EXCERPT_CHARS)
    while True:
        for label, texts in enumerate(texts_by_lang):
            chars = texts[rng.integers(len(texts))]
            length = int(np.exp(rng.uniform(log_min, log_max)))
            start = rng.integers(max(len(chars) - length, 0) + 1)
            yield chars[start : start + length], label


def _train(
    languages: tuple[str, ...],
    examples: Iterator[Example],
    steps: int,
    rng: np.random.Generator,
) -> LanguageModel:
    """Minimize cross-entropy with SGD, one excerpt per step. Unseen subwords keep a zero embedding."""
    embeddings = np.zeros((1 << _BUCKET_BITS, _EMBEDDING_DIM), np.float32)
    head = rng.normal(size=(_EMBEDDING_DIM, len(languages)))
    for learning_rate, (chars, label) in zip(
        np.linspace(0.5, 0, steps, endpoint=False), examples, strict=False
    ):
        buckets, counts = np.unique(_hash_subwords(chars), return_counts=True)
        frequencies = counts / max(counts.sum(), 1)
        hidden = frequencies @ embeddings[buckets]
        error = _softmax(hidden @ head)
        error[label] -= 1
        embeddings[buckets] -= learning_rate * np.outer(frequencies, head @ error)
        head -= learning_rate * np.outer(hidden, error)
    if len(languages) < _EMBEDDING_DIM:
        # The head is linear, so folding it into the embedding table leaves fewer dimensions to average at inference.
        embeddings = (embeddings @ head).astype(np.float32)
        head = np.eye(len(languages))
    return LanguageModel(languages, embeddings, head)


def _predict_examples(
    model: LanguageModel, examples: Sequence[Example]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the examples' logits, subword counts (as a column vector) and labels."""
    logits, counts = map(
        np.array, zip(*(model.logits(chars) for chars, _ in examples), strict=True)
    )
    return logits, counts[:, None], np.array([label for _, label in examples])


def _calibrate(model: LanguageModel, examples: Sequence[Example]) -> LanguageModel:
    """Grid-search ``sharpness`` and ``growth``, and return the model with the lowest log loss."""
    logits, counts, labels = _predict_examples(model, examples)

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(logits, counts)[np.arange(len(labels)), labels]
            + 1e-9
        ).mean()

    param_grid = product(np.geomspace(0.02, 4, 24), (0.0, 0.125, 0.25, 0.5))
    return min(
        (
            replace(model, sharpness=sharpness, growth=growth)
            for sharpness, growth in param_grid
        ),
        key=log_loss,
    )


def _select_threshold(
    model: LanguageModel, examples: Sequence[Example], precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 whose accepted predictions reach ``precision``, or 1.0 if none."""
    logits, counts, labels = _predict_examples(model, examples)
    scores = model.probabilities(logits, counts).max(axis=1)
    is_correct = logits.argmax(axis=1) == labels
    candidates = (0.5, *np.sort(scores[scores > 0.5]).tolist())
    return next(
        (
            threshold
            for threshold in candidates
            if np.sum(is_correct[scores >= threshold] - precision) >= 0
        ),
        1.0,
    )
