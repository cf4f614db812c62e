"""Tests for pretrained models, using real subword tokenizers, a small transformer and a minimal ONNX encoder."""

import json
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.resource import ResourceInformation
from pyspark.sql import functions as F

from argumark.cli import main
from argumark.models.devices import DeviceError, resolve_provider
from argumark.models.pretrained import (
    JsonTokenizer,
    SentencePieceTokenizer,
    load_pretrained,
)
from argumark.models.tokenizers import SpecialTokens
from argumark.operators.inference import text_vector
from argumark.operators.scoring import (
    build_assembled_contexts,
    encode_essay_contexts,
    score_discourses,
)
from argumark.schemas import CLASSES, SCORES
from tests.comparison import assert_same_rows
from tests.plain import csv_rows, softmax
from tests.samples import EDGE_CASE_TEXTS, UPLOAD_HEADER, folder_from_environment, frame

tokenizers = pytest.importorskip("tokenizers")
sentencepiece = pytest.importorskip("sentencepiece")
pytest.importorskip("onnxruntime")

MODEL_TEXTS_SQL = """WITH @essays SELECT pos, discourse_text || ' </s> ' || essay_text AS text
                     FROM discourses JOIN essays USING (essay_id) WHERE text IS NOT NULL"""
EOS_TOKEN = "<|endoftext|>"
SPECIAL_TOKENS_BY_FILE = {
    "byte_bpe_50k.json": SpecialTokens(EOS_TOKEN, EOS_TOKEN, EOS_TOKEN, EOS_TOKEN),
    "word_bpe_49k.json": SpecialTokens(
        EOS_TOKEN, "<|startoftext|>", EOS_TOKEN, EOS_TOKEN
    ),
    "piece_bpe_32k.model": SpecialTokens("<unk>", "<s>", "</s>", "<unk>"),
}


def tokenizer_file(name: str) -> Path:
    return folder_from_environment("TOKENIZER_DIR", "the tokenizer files") / name


def encode_pair(tokenizer, discourse: str, essay: str) -> list[int]:
    segments = tokenizer.encode_discourses(
        pa.array([discourse])
    ), tokenizer.encode_essays(pa.array([essay]))
    return tokenizer.frame(
        *(segment.pack(tokenizer.dtype) for segment in segments), max_length=512
    ).ids.tolist()


def build_embedding_graph(embeddings: np.ndarray) -> bytes:
    """Serialize an ONNX model whose hidden states are rows of ``embeddings``. Field numbers follow onnx.proto."""

    def varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + varint(value >> 7)
        )

    def field(number: int, *parts: bytes | int) -> bytes:
        if isinstance(parts[0], int):
            return b"".join(varint(number << 3) + varint(part) for part in parts)
        return varint(number << 3 | 2) + varint(sum(map(len, parts))) + b"".join(parts)

    node = field(
        1,
        field(1, b"table"),
        field(1, b"input_ids"),
        field(2, b"states"),
        field(4, b"Gather"),
    )
    weights = field(
        5,
        field(1, *embeddings.shape),
        field(2, 1),
        field(8, b"table"),
        field(9, embeddings.tobytes()),
    )
    value_infos = [
        field(number, field(1, name), field(2, field(1, field(1, element_type))))
        for number, name, element_type in ((11, b"input_ids", 7), (12, b"states", 1))
    ]
    return (
        field(1, 8)
        + field(7, node, field(2, b"lookup"), weights, *value_infos)
        + field(8, field(2, 13))
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_json_tokenizer_pair_encoding_matches_concatenated_text(name):
    tokenizer = JsonTokenizer(
        tokenizer_file(name).read_bytes(), SPECIAL_TOKENS_BY_FILE[name]
    )
    reference = tokenizers.Tokenizer.from_file(str(tokenizer_file(name)))
    for discourse, essay in zip(
        [*EDGE_CASE_TEXTS, f"a{EOS_TOKEN}b"],
        ["Cars pollute.", *reversed(EDGE_CASE_TEXTS)],
        strict=True,
    ):
        full_ids = reference.encode(
            f"{discourse} {EOS_TOKEN} {essay}", add_special_tokens=False
        ).ids
        assert encode_pair(tokenizer, discourse, essay) == [
            tokenizer.start_id,
            *full_ids[:510],
            tokenizer.separator_id,
        ]


@pytest.mark.parametrize("scheme", ["always", "first"])
def test_tokenizer_deduplicates_words_only_when_token_ids_are_unchanged(scheme):
    special_tokens = SpecialTokens("<pad>", "<s>", "</s>", "<unk>")
    pre_tokenizers = tokenizers.pre_tokenizers
    vocab = [(piece, -1.0) for piece in (*special_tokens, *"▁abcers", "▁car", "ar")]
    reference = tokenizers.Tokenizer(tokenizers.models.Unigram(vocab, unk_id=3))
    whitespace_split = pre_tokenizers.Split(tokenizers.Regex(r"[ \t\r\n]+"), "removed")
    reference.pre_tokenizer = pre_tokenizers.Sequence(
        [whitespace_split, pre_tokenizers.Metaspace(prepend_scheme=scheme)]
    )
    reference.add_special_tokens(list(special_tokens))
    texts = [
        *EDGE_CASE_TEXTS,
        " a</s>b\r\n</s>\tcar▁s a\xa0b\x0bc 中 文 ",
        "ab" * 40,
        *["cars are scarce"] * 500,
    ]
    tokenizer = JsonTokenizer(reference.to_str().encode(), special_tokens)
    tokenizer._backend = Mock(wraps=tokenizer._backend)
    assert tokenizer.encode(pa.array(texts)).to_lists().to_pylist() == [
        reference.encode(text).ids for text in texts
    ]
    assert (tokenizer._backend.encode.call_count < 100) == (scheme == "always")
    assert len(tokenizer.encode(pa.array([], pa.string()))) == 0


def test_sentencepiece_tokenizer_inserts_one_separator_between_segments():
    name = "piece_bpe_32k.model"
    tokenizer = SentencePieceTokenizer(
        tokenizer_file(name).read_bytes(), SPECIAL_TOKENS_BY_FILE[name]
    )
    encode = sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_file(name))
    ).encode
    discourse, essay = "Cars pollute.", "Buses help."
    assert encode_pair(tokenizer, discourse, essay) == [
        1,
        *encode(discourse),
        2,
        *encode(essay),
        2,
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_exported_checkpoints_score_corpus_on_executors(spark, tmp_path, name):
    rng = np.random.default_rng(0)
    embeddings, weight, bias = (
        rng.normal(size=shape).astype(np.float32) for shape in ((50_257, 5), (3, 5), 3)
    )
    (tmp_path / "encoder.onnx").write_bytes(build_embedding_graph(embeddings))
    np.savez(tmp_path / "head.npz", weight=weight, bias=bias)
    model = load_pretrained(
        spark,
        str(tokenizer_file(name)),
        [str(tmp_path)],
        special=SPECIAL_TOKENS_BY_FILE[name],
        batch_size=4,
    )

    discourses = frame(
        spark,
        "discourses",
        [(pos, "d", "e", text) for pos, text in enumerate(EDGE_CASE_TEXTS)],
    )
    essays = frame(spark, "essay_id string, essay_text string", [("e", "Buses help.")])
    scored = sorted(
        score_discourses(discourses, essays, model).select("pos", *SCORES).collect()
    )
    pooled = np.array(
        [
            embeddings[encode_pair(model.tokenizer, text, "Buses help.")].mean(0, float)
            for text in EDGE_CASE_TEXTS
        ]
    )
    np.testing.assert_allclose(
        np.array(scored)[:, 1:],
        softmax(pooled @ weight.T + bias)[:, [2, 0, 1]],
        atol=1e-12,
    )


def test_cli_accepts_special_tokens_class_order_and_batch_size(spark, tmp_path, output):
    name = "piece_bpe_32k.model"
    rng = np.random.default_rng(1)
    embeddings, weight, bias = (
        rng.normal(size=shape).astype(np.float32) for shape in ((32_000, 5), (3, 5), 3)
    )
    (tmp_path / "encoder.onnx").write_bytes(build_embedding_graph(embeddings))
    (tmp_path / "head.json").write_text(
        json.dumps({"weights": weight.tolist(), "bias": bias.tolist()})
    )
    (tmp_path / "corpus.csv").write_text(UPLOAD_HEADER + "d,e,Cars pollute.,Lead\n")
    (tmp_path / "e.txt").write_text("Buses help.")
    paths = {
        "discourses": tmp_path / "corpus.csv",
        "essays": tmp_path,
        "output": output.path,
    }
    paths |= {"tokenizer": tokenizer_file(name), "checkpoints": tmp_path}
    options = (
        "--special-tokens",
        *SPECIAL_TOKENS_BY_FILE[name],
        "--classes",
        *CLASSES,
        "--batch-size",
        "2",
    )
    main(
        [
            "score-corpus",
            *(f"--{option}={path}" for option, path in paths.items()),
            *options,
        ]
    )
    tokenizer = SentencePieceTokenizer(
        tokenizer_file(name).read_bytes(), SPECIAL_TOKENS_BY_FILE[name]
    )
    token_ids = encode_pair(tokenizer, "Cars pollute.", "Buses help.")
    _, (_, *scores) = csv_rows((output / "predictions").latest())
    assert list(map(float, scores)) == pytest.approx(
        softmax(weight @ embeddings[token_ids].mean(0, float) + bias)
    )


def test_assembled_contexts_match_full_text_encoding_including_whitespace(spark, model):
    name = "byte_bpe_50k.json"
    model = replace(
        model,
        tokenizer=JsonTokenizer(
            tokenizer_file(name).read_bytes(), SPECIAL_TOKENS_BY_FILE[name]
        ),
        max_length=24,
    )
    essays = {"gaps": ["a", " ", "", "b"], "blank": ["", "", " \t"] * 20}
    essays["long"] = ["one two three ", "", "\n four"] * 40
    rows = [(essay_id, text) for essay_id, texts in essays.items() for text in texts]
    discourses = frame(
        spark, "discourses", [(40_000 * i, "d", *row) for i, row in enumerate(rows)]
    )
    essay_rows = [
        (essay_id, "\n".join([*texts, ""])) for essay_id, texts in essays.items()
    ]
    expected = encode_essay_contexts(
        frame(spark, "essay_id string, essay_text string", essay_rows), model
    )
    assert_same_rows(
        build_assembled_contexts(discourses, model),
        expected.select("essay_id", "context"),
    )


def transformer_states(
    weights: dict[str, np.ndarray], token_ids: list[int]
) -> np.ndarray:
    """Compute the hidden states of a single-layer, single-head transformer from its raw weights."""

    def dense(name: str, x: np.ndarray) -> np.ndarray:
        return x @ weights[f"layer_0.{name}.weight"] + weights[f"layer_0.{name}.bias"]

    def layer_norm(name: str, x: np.ndarray) -> np.ndarray:
        normalized = (x - x.mean(1, keepdims=True)) / np.sqrt(
            x.var(1, keepdims=True) + 1e-5
        )
        return normalized * weights[f"{name}.weight"] + weights[f"{name}.bias"]

    x = layer_norm(
        "norm", weights["tokens"][token_ids] + weights["positions"][: len(token_ids)]
    )
    attention = softmax(dense("query", x) @ dense("key", x).T / 4)
    x = layer_norm(
        "layer_0.attention_norm", x + dense("mix", attention @ dense("value", x))
    )
    return layer_norm(
        "layer_0.output_norm", x + dense("down", np.maximum(dense("up", x), 0))
    )


def export_random_model(spark, folder: Path, seed: int, **options):
    """Export and load a model with a fixed head and random embeddings generated from ``seed``."""
    name = "piece_bpe_32k.model"
    rng = np.random.default_rng(seed)
    folder.mkdir(exist_ok=True)
    (folder / "encoder.onnx").write_bytes(
        build_embedding_graph(rng.normal(size=(32_000, 2)).astype(np.float32))
    )
    np.savez(folder / "head.npz", weight=np.eye(3, 2), bias=np.zeros(3))
    return load_pretrained(
        spark,
        str(tokenizer_file(name)),
        [str(folder)],
        special=SPECIAL_TOKENS_BY_FILE[name],
        **options,
    )


def test_graph_is_identified_by_content_and_loaded_from_executor_copy(spark, tmp_path):
    def embed(model) -> list:
        return (
            spark.range(8, numPartitions=4)
            .select(text_vector(model, F.hex("id")))
            .collect()
        )

    model = export_random_model(spark, tmp_path / "one", 7)
    copy = export_random_model(spark, tmp_path / "copy", 7, device="cpu")
    model.checkpoints[0].encoder.ship(spark)
    replacement = export_random_model(spark, tmp_path / "one", 8)
    assert model.name == copy.name != replacement.name
    (tmp_path / "one" / "encoder.onnx").write_bytes(b"")
    assert embed(model) == embed(copy)
    with pytest.raises(ValueError, match="has changed since it was loaded"):
        embed(replacement)


def test_task_uses_gpu_assigned_by_spark():
    resources = {"gpu": ResourceInformation("gpu", ["3"])}
    assert resolve_provider("cuda", resources) == (
        "CUDAExecutionProvider",
        {"device_id": "3"},
    )
    assert resolve_provider("rocm:1", {}) == (
        "ROCMExecutionProvider",
        {"device_id": "1"},
    )
    assert resolve_provider("cpu", resources) == ("CPUExecutionProvider", {})


@pytest.mark.parametrize(
    ("device", "message"),
    [("abacus", "unknown"), ("cuda", "no GPU"), ("rocm:0", "unavailable")],
)
def test_unusable_device_fails_before_any_io(spark, output, device, message):
    inputs = (
        "--discourses=none",
        "--essays=none",
        "--tokenizer=none",
        "--checkpoints=none",
    )
    with pytest.raises(DeviceError, match=message):
        main(["score-corpus", *inputs, f"--output={output.path}", f"--device={device}"])
    assert not Path(output.path).exists()
