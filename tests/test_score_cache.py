import json
from dataclasses import replace

import pytest

from argumark.cli import main
from tests.samples import UPLOAD_HEADER, body, frame

ESSAYS_SCHEMA = "essay_id string, essay_text string"


@pytest.fixture(scope="module")
def sources(awkward) -> dict:
    return {
        "corpus": awkward.corpus(),
        "uploads": awkward["uploads"],
        "submissions": awkward["submissions"],
    }


def test_cli_shares_cache_across_input_sources(
    spark, awkward, output, tmp_path, capsys
):
    (tmp_path / "upload.csv").write_text(UPLOAD_HEADER + "d,e,people,Lead\n")
    (tmp_path / "typed.json").write_text(body("other", "people"))
    common_args = (
        f"--cache={tmp_path}/cache",
        f"--model={awkward.path}",
        f"--output={output.path}",
    )
    for source, expected_counts in (("uploads", (1, 0)), ("submissions", (0, 1))):
        main(["score-cached", f"--{source}={tmp_path}", *common_args])
        report = json.loads(capsys.readouterr().out)
        assert (report["rows_newly_scored"], report["rows_reused"]) == expected_counts
