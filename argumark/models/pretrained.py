"""Pretrained transformer checkpoints, exported to ONNX, with their subword tokenizer.

``tokenizers``, ``sentencepiece`` and ``onnxruntime`` are optional dependencies and are imported lazily.
"""

import io
import json
import os
import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from argumark.functions.arrow import sum_segments
from argumark.models.devices import CPU, DeviceError, require_device, get_task_provider
from argumark.models.encoders import Encoder
from argumark.models.model import Checkpoint, Head, Model, digest
from argumark.models.tokenizers import SpecialTokens, Tokenizer
from argumark.models.tokens import TokenBatch
from argumark.schemas import HEAD_CLASSES, MAX_LENGTH
from argumark.shipping import ship_file
from argumark.sources.outputs import Output
from argumark.sources.storage import Storage, file_digest, read_bytes, read_chunks

BATCH_SIZE = 16
CONFIG_FILE = "config.json"
# Limits for each worker's token id cache: number of words, and characters per word.
_WORD_CACHE_SIZE = 100_000
_MAX_CACHED_WORD_LENGTH = 32


class JsonTokenizer(Tokenizer):
    """Wraps a ``tokenizer.json`` from ``tokenizers``. Caches ids per word if words are tokenized independently."""

    def __init__(self, definition: bytes, special: SpecialTokens):
        import tokenizers

        self._backend = tokenizers.Tokenizer.from_buffer(definition)
        super().__init__(self._backend.get_vocab(), special)
        self._backend.no_truncation()
        self._backend.no_padding()
        if self.separator_id not in self._backend.get_added_tokens_decoder():
            self._backend.add_special_tokens([special.separator])
        self._word_breaks = _word_breaks(json.loads(self._backend.to_str()))
        self._known = {}

    def encode(self, texts: pa.StringArray) -> TokenBatch:
        if not self._word_breaks:
            return TokenBatch.from_lists(
                [self._text_ids(text) for text in texts.to_pylist()]
            )
        delimiter, *other_delimiters = self._word_breaks
        for other_delimiter in other_delimiters:
            texts = pc.replace_substring(texts, other_delimiter, delimiter)
        words = pc.split_pattern(texts, delimiter)
        dict_encoded = words.values.dictionary_encode()
        ids = pa.array(
            map(self._word_ids, dict_encoded.dictionary.to_pylist()),
            pa.list_(pa.int64()),
        )
        ids = ids.take(dict_encoded.indices)
        lengths = sum_segments(ids.value_lengths().to_numpy(), words.offsets.to_numpy())
        return TokenBatch(ids.flatten().to_numpy(), lengths)

    def _text_ids(self, text: str) -> list[int]:
        return self._backend.encode(text, add_special_tokens=False).ids

    def _word_ids(self, word: str) -> list[int]:
        if (ids := self._known.get(word)) is None:
            ids = self._text_ids(word)
            if (
                len(self._known) < _WORD_CACHE_SIZE
                and len(word) <= _MAX_CACHED_WORD_LENGTH
            ):
                self._known[word] = ids
        return ids


class SentencePieceTokenizer(Tokenizer):
    """Wraps a SentencePiece model. Text is split on separator tokens first, as the model does not recognize them."""

    def __init__(self, definition: bytes, special: SpecialTokens):
        import sentencepiece

        self._backend = sentencepiece.SentencePieceProcessor(model_proto=definition)
        vocabulary = {
            self._backend.id_to_piece(token_id): token_id
            for token_id in range(self._backend.vocab_size())
        }
        super().__init__(vocabulary, special)

    def encode(self, texts: pa.StringArray) -> TokenBatch:
        return TokenBatch.from_lists(
            [self._encode_one(text) for text in texts.to_pylist()]
        )

    def _encode_one(self, text: str) -> list[int]:
        ids = []
        for part in text.split(self.separator):
            ids += [*self._backend.encode(part.strip()), self.separator_id]
        return ids[:-1]


class OnnxEncoder(Encoder):
    """Runs an ONNX graph on ``input_ids`` and ``attention_mask``. Its first output must be the last hidden states.

    The graph is identified by its file digest. Each executor fetches the file once, and its Python workers load it
    lazily from local disk onto ``device``.
    """

    is_costly = True

    def __init__(
        self,
        uri: str,
        width: int,
        pad_id: int,
        batch_size: int = BATCH_SIZE,
        device: str = CPU,
    ):
        super().__init__(width, batch_size)
        self.uri = uri
        self.digest = file_digest(uri)
        self.pad_id = pad_id
        self.device = device

    def ship(self, spark: SparkSession) -> None:
        ship_file(spark, self.digest, read_chunks(self.uri))

    def pool(self, inputs: TokenBatch) -> np.ndarray:
        """Mean-pool the hidden states, batching inputs of similar length to minimize padding."""
        order = np.argsort(inputs.lengths, kind="stable")
        sorted_inputs = TokenBatch.unpack(
            inputs.pack(inputs.ids.dtype).take(order), inputs.ids.dtype
        )
        return super().pool(sorted_inputs)[np.argsort(order)]

    def states(self, inputs: TokenBatch) -> np.ndarray:
        provider, options = get_task_provider(self.device)
        session = _get_onnx_session(SparkFiles.get(self.digest), provider, **options)
        ids, mask = inputs.padded(self.pad_id)
        tensors = {
            "input_ids": ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(ids),
        }
        hidden_states = session.run(
            None, {node.name: tensors[node.name] for node in session.get_inputs()}
        )[0]
        return hidden_states[mask == 1].T


def load_pretrained(
    spark: SparkSession,
    tokenizer_file: str,
    checkpoint_folders: Sequence[str],
    *,
    special: SpecialTokens | None = None,
    classes: Sequence[str] = HEAD_CLASSES,
    max_length: int = MAX_LENGTH,
    batch_size: int = BATCH_SIZE,
    device: str = CPU,
) -> Model:
    """Load a pretrained model to run on ``device``, which must be available. Its name is a digest of its content.

    ``tokenizer_file`` is a ``tokenizers`` definition if it ends in ``.json``, otherwise a SentencePiece model.
    Each checkpoint folder contains ``encoder.onnx`` and its head: ``head.json`` with ``weights`` and ``bias``, or
    ``head.npz`` with ``weight`` and ``bias``. ``classes`` gives the row order of the heads.
    """
    require_device(spark, device)
    tokenizer_cls = (
        JsonTokenizer if tokenizer_file.endswith(".json") else SentencePieceTokenizer
    )
    special = special or SpecialTokens()
    definition = read_bytes(Storage(spark, tokenizer_file).uri(tokenizer_file))
    tokenizer = tokenizer_cls(definition, special)
    checkpoints = []
    for folder in checkpoint_folders:
        storage = Storage(spark, folder)
        head = Head(
            *(np.array(values, np.float64) for values in _read_head(storage, folder)),
            tuple(classes),
        )
        graph_uri = storage.uri(f"{folder}/encoder.onnx")
        encoder = OnnxEncoder(
            graph_uri, head.weights.shape[1], tokenizer.pad_id, batch_size, device
        )
        checkpoints.append(Checkpoint(encoder, head))
    digest_parts = [
        (ckpt.encoder.digest, ckpt.head.weights, ckpt.head.bias) for ckpt in checkpoints
    ]
    name = digest(
        np.frombuffer(definition, np.uint8),
        special,
        list(classes),
        max_length,
        digest_parts,
    )
    return Model(name, tokenizer, tuple(checkpoints), max_length)


def load_model_folder(
    spark: SparkSession,
    folder: str,
    *,
    max_length: int | None = None,
    batch_size: int = BATCH_SIZE,
    device: str = CPU,
) -> Model:
    """Load a model from ``config.json``, ``tokenizer.json`` or ``tokenizer.model``, and ``fold_<k>`` subfolders.

    The config defines ``pad_token``, ``cls_token``, ``sep_token`` and ``unk_token``, the heads' class order as
    ``labels``, and a default ``max_length`` that the argument overrides.
    """
    storage = Storage(spark, folder)
    config = json.loads(read_bytes(storage.uri(f"{folder}/{CONFIG_FILE}")))
    names = storage.names(folder)
    folds = sorted(
        (name for name in names if re.fullmatch(r"fold_[0-9]+", name)),
        key=lambda name: (len(name), name),
    )
    return load_pretrained(
        spark,
        (
            f"{folder}/tokenizer.json"
            if "tokenizer.json" in names
            else f"{folder}/tokenizer.model"
        ),
        [f"{folder}/{name}" for name in folds],
        special=SpecialTokens(
            *(config[f"{role}_token"] for role in ("pad", "cls", "sep", "unk"))
        ),
        classes=config.get("labels", HEAD_CLASSES),
        max_length=max_length or config.get("max_length", MAX_LENGTH),
        batch_size=batch_size,
        device=device,
    )


def unpack_model_files(files: DataFrame, output: Output) -> str:
    """Extract model files from a ``file_name, content`` table and return the output folder."""

    def write_files(folder: str) -> None:
        storage = Storage(output.spark, folder)
        for name, content in files.select("file_name", "content").toLocalIterator():
            if ".." in name.split("/"):
                raise ValueError(f"The model file {name} lies outside its folder.")
            storage.write_bytes(f"{folder}/{name}", bytes(content))

    return output.commit(write_files)


def _word_breaks(definition: dict) -> list[str]:
    """Return the pre-tokenizer's whitespace delimiters, or an empty list if a word's ids may depend on context."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    first_step, *later_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    pattern = first_step.get("pattern", {}).get("Regex", "")
    words_are_independent = (
        (first_step.get("type"), first_step.get("behavior"), first_step.get("invert"))
        == ("Split", "Removed", False)
        and re.fullmatch(r"\[( |\\[trn])+\]\+?", pattern)
        and all(
            step["type"] == "Metaspace" and step["prepend_scheme"] != "first"
            for step in later_steps
        )
        and not (definition["normalizer"] or definition["model"].get("dropout"))
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(pattern, token["content"])
            for token in definition["added_tokens"]
        )
    )
    return [
        char for char in " \t\r\n" if words_are_independent and re.match(pattern, char)
    ]


def _read_head(storage: Storage, folder: str) -> tuple:
    if storage.exists(f"{folder}/head.json"):
        head = json.loads(read_bytes(storage.uri(f"{folder}/head.json")))
        return head["weights"], head["bias"]
    arrays = np.load(io.BytesIO(read_bytes(storage.uri(f"{folder}/head.npz"))))
    return arrays["weight"], arrays["bias"]


@lru_cache(maxsize=8)
def _get_onnx_session(path: str, provider: str, **provider_options: str):
    import onnxruntime

    options = onnxruntime.SessionOptions()
    # Spark sets this variable to the number of cores per task.
    options.intra_op_num_threads = int(os.environ.get("OMP_NUM_THREADS", "1"))
    session = onnxruntime.InferenceSession(
        path, options, providers=[(provider, provider_options)]
    )
    # Fail fast: ONNX Runtime silently falls back to the CPU, where a GPU job would run for days.
    if provider not in session.get_providers():
        raise DeviceError(f"{provider} could not be started.")
    return session
