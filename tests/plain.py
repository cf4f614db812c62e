"""Naive reference implementations of the model and the CSV parser, used to compute expected results in tests."""

import csv
import re
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from argumark.functions.text import TOKEN_PATTERN


class ReferenceModel:
    """Reference model that loads the model tables from a directory and scores one text at a time."""

    def __init__(self, model_dir: Path | str):
        tokens = pq.read_table(f"{model_dir}/model_tokens.parquet").to_pylist()
        self.embeddings = {row["piece"]: np.array(row["embeddings"]) for row in tokens}
        self.heads = (
            pq.read_table(f"{model_dir}/model_heads.parquet")
            .sort_by("fold")
            .to_pylist()
        )

    def pooled(self, text: str, fold: int = 0, max_length: int = 512) -> np.ndarray:
        tokens = ["[CLS]", *re.findall(TOKEN_PATTERN, text)[: max_length - 2], "[SEP]"]
        vectors = np.array(
            [
                self.embeddings.get(token, self.embeddings["[UNK]"])[fold]
                for token in tokens
            ]
        )
        return np.tanh(vectors + vectors.mean(axis=0)).mean(axis=0)

    def logits(self, text: str, fold: int = 0, max_length: int = 512) -> np.ndarray:
        """Return the logits in output column order: Ineffective, Adequate, Effective."""
        head = self.heads[fold]
        pooled = self.pooled(text, fold, max_length)
        adequate, effective, ineffective = (
            np.array(head["weights"]) @ pooled + head["bias"]
        )
        return np.array([ineffective, adequate, effective])

    def scores(
        self, discourse: str, essay: str, fold: int = 0, max_length: int = 512
    ) -> np.ndarray:
        return softmax(self.logits(f"{discourse} [SEP] {essay}", fold, max_length))


def softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True))


def reference_parse_csv(content: str) -> tuple[list[list[str]], bool]:
    """Parse CSV text into records, skipping empty lines, and report whether it ends in an unterminated quote."""
    records = []
    fields = []
    field = ""
    state = "start"
    for character in content.removeprefix("\N{BYTE ORDER MARK}") + "\n":
        if state == "quoted":
            state = "closed" if character == '"' else "quoted"
            field += "" if character == '"' else character
        elif character == '"' and state in ("start", "closed"):
            field = field + ('"' if state == "closed" else "")
            state = "quoted"
        elif character == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif character in "\r\n":
            records += [[*fields, field]] if fields or state != "start" else []
            fields, field, state = [], "", "start"
        else:
            field, state = field + character, "bare"
    return records, state == "quoted"


def csv_rows(path: Path | str) -> list[list[str]]:
    """Return the header followed by all records of a CSV file, or of a directory's part files in name order."""
    rows = []
    for file in (
        [Path(path)] if Path(path).is_file() else sorted(Path(path).glob("part-*.csv"))
    ):
        with file.open(newline="", encoding="utf-8") as lines:
            header, *records = csv.reader(lines)
        rows = (rows or [header]) + records
        assert header == rows[0]
    return rows
