import random
import re
import textwrap
from collections import Counter
from itertools import product

import pytest

from argumark.llm.license_templates import TEMPLATES, Template
from argumark.llm.licenses import (
    MAX_GAP,
    MAX_TEMPLATE_CHARS,
    MIN_ALIGNED_BIGRAMS,
    scan_licenses,
)
from tests.llm.corpus import (
    ODD_ROWS,
    assert_passed_through,
    by_id,
    frame,
    prose,
    records,
    with_clashing_columns,
)


def bigrams(text: str) -> list[tuple[str, str]]:
    words = re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))
    return list(zip(words, words[1:], strict=False))


def reference_passages(
    doc_bigrams: list, template_bigrams: list
) -> set[tuple[int, int]]:
    hits = [pos for pos, bigram in enumerate(doc_bigrams) if bigram in template_bigrams]
    runs = []
    for pos in hits:
        if not runs or pos - runs[-1][-1] > MAX_GAP + 1:
            runs.append([])
        runs[-1].append(pos)
    votes = Counter(pos - template_bigrams.index(doc_bigrams[pos]) for pos in hits)
    offsets = [
        offset
        for offset, count in votes.items()
        if count >= min(len(template_bigrams) / 4, MIN_ALIGNED_BIGRAMS)
    ]
    windows = [
        [pos for pos in hits if offset <= pos < offset + len(template_bigrams)]
        for offset in offsets
    ]
    return {
        (run[0], run[-1])
        for run in runs + windows
        if run[-1] - run[0] < 2 * len(template_bigrams)
    }


def reference_scan(text: str, templates: list[Template], threshold: float) -> dict:
    """Score every candidate passage against its template without size-based pruning."""
    doc_bigrams = bigrams(text)
    matches = []
    selected = []
    for template in templates:
        template_set = set(bigrams(template.text))
        required = {pair for phrase in template.required for pair in bigrams(phrase)}
        for first, last in reference_passages(doc_bigrams, bigrams(template.text)):
            passage_set = set(doc_bigrams[first : last + 1])
            overlap = len(passage_set & template_set)
            if (
                dice := 2 * overlap / (len(passage_set) + len(template_set))
            ) >= threshold and required <= passage_set:
                matches.append(
                    (
                        overlap - len(passage_set ^ template_set),
                        (overlap, dice, template.license),
                        first,
                        last,
                    )
                )
    covered = Counter()
    for _, match, first, last in sorted(matches, reverse=True):
        if 2 * sum(covered[pos] for pos in range(first, last + 1)) < last + 1 - first:
            covered.update(range(first, last + 1))
            selected.append(match)
    _, dice, name = max(selected, default=(0, None, None))
    return {
        "license": name,
        "dice": dice,
        "licenses": sorted({match[2] for match in selected}),
    }


def test_detects_every_template_embedded_in_other_text(spark):
    rows = [
        (i, f"{prose(i)}\n{template.text} {prose(-i)}")
        for i, template in enumerate(TEMPLATES)
    ]
    results = by_id(scan_licenses(frame(spark, rows)))
    for i, template in enumerate(TEMPLATES):
        assert (results[i]["license"], results[i]["terms"]) == (
            template.license,
            template.terms,
        )
        # An adjacent word such as "or" can extend the matched passage by one bigram.
        assert results[i]["dice"] > 0.98


@pytest.mark.parametrize("between", ["\n\n", "\n\nCopyright 2031 Example Works\n\n"])
def test_detects_all_consecutive_licenses(spark, between):
    # The notice files and their copyright holder are synthetic.
    longest_texts = {
        t.license: t.text for t in sorted(TEMPLATES, key=lambda t: len(t.text))
    }
    names = (
        "MIT",
        "ISC",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "Apache-2.0",
        "GPL-2.0",
        "LGPL-3.0",
        "CC-BY-NC-4.0",
    )
    files = [*product(names, repeat=2), names, ("BSD-3-Clause",) * 3]
    texts = [
        between.join(textwrap.fill(longest_texts[name], 50) for name in file)
        for file in files
    ]
    results = by_id(scan_licenses(frame(spark, list(enumerate(texts)))))
    mismatches = {
        file: results[i]["licenses"]
        for i, file in enumerate(files)
        if results[i]["licenses"] != sorted(set(file))
    }
    assert len(mismatches) == 0, mismatches


def test_long_notice_lists_match_brute_force(spark):
    rng = random.Random(3)
    texts = [
        "\n".join(template.text for template in rng.choices(TEMPLATES, k=count))
        for count in (5, 10, 20, 40, 300)
    ]
    results = by_id(scan_licenses(frame(spark, list(enumerate(texts)))))
    for i, text in enumerate(texts):
        expected = reference_scan(text, TEMPLATES, 0.8)
        assert {column: results[i][column] for column in expected} == expected


def test_ignores_case_spelling_variants_and_line_breaks(spark):
    rows = [
        (
            1,
            f"{prose(1)}\n * LICENCED under the apache\n * licence -- version 2.0\n{prose(2)}",
        ),
        (
            2,
            "All rights reserved.\nThis work is licensed under the GNU General Public License, version 3.",
        ),
        (
            3,
            "He was released under the terms of the treaty. All of the rights of the public are reserved for later.",
        ),
    ]
    results = by_id(scan_licenses(frame(spark, rows)))
    assert results[1]["licenses"] == ["Apache-2.0"]
    assert (results[2]["license"], results[2]["licenses"]) == (
        "GPL-3.0",
        ["GPL-3.0", "LicenseRef-All-Rights-Reserved"],
    )
    assert (results[3]["license"], results[3]["licenses"]) == (None, [])


@pytest.mark.parametrize("ending", ["", "\n"])
def test_notice_matches_only_named_license_and_version(spark, ending):
    notices = {
        "This project is licensed under the GPL License.": ["GPL-1.0-or-later"],
        "This project is licensed under the AGPL-3.0 License.": ["AGPL-3.0"],
        "This project is licensed under the Business Source License 1.1.": ["BUSL-1.1"],
        "This project is licensed under the Apache 2.0 License.": ["Apache-2.0"],
        "This project is licensed under the MIT License.": ["MIT"],
        "This project is licensed under the Example Works License.": [],
        "Licensed under the Apache License, Version 1.1.": ["Apache-1.1"],
        "Licensed under the Apache License, Version 1.0.": [],
        "Licensed under CC BY-NC 3.0.": [],
        "Distributed under the terms of the GPLv2.": ["GPL-2.0"],
        "// SPDX-License-Identifier: LGPL-2.1-only": ["LGPL-2.1"],
        "Code released under the MIT License, text licensed under CC BY-NC 4.0, all rights reserved": [
            "CC-BY-NC-4.0",
            "LicenseRef-All-Rights-Reserved",
            "MIT",
        ],
    }
    results = records(
        scan_licenses(
            frame(spark, [(i, text + ending) for i, text in enumerate(notices)])
        )
    )
    assert {row["text"].strip(): row["licenses"] for row in results} == notices


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_size_pruning_preserves_all_brute_force_matches(spark, threshold):
    rng = random.Random(1)
    token_lists = [rng.choices("abcdef", k=rng.randint(1, 24)) for _ in range(30)]
    templates = [
        Template(
            f"L{i}", "permissive", " ".join(tokens), (" ".join(tokens[:2]),) * (i % 2)
        )
        for i, tokens in enumerate(token_lists)
    ]

    def mutate(tokens: list[str]) -> list[str]:
        return [
            token
            for word in tokens
            for token in rng.choices([[word], [], [word, "x"]], [18, 1, 1])[0]
        ]

    docs = (
        [
            word
            for tokens in rng.choices(token_lists, k=i % 5)
            for word in mutate(tokens)
        ]
        for i in range(300)
    )
    texts = [
        "".join(word + rng.choice([" ", " ", ". ", "\n"]) for word in tokens)
        for tokens in docs
    ]
    results = by_id(
        scan_licenses(frame(spark, list(enumerate(texts))), templates, threshold)
    )
    assert sum(len(row["licenses"]) > 1 for row in results.values()) > 30
    for i, text in enumerate(texts):
        expected = reference_scan(text, templates, threshold)
        assert {column: results[i][column] for column in expected} == expected


def test_offset_voting_finds_all_sliding_window_matches(spark):
    rng = random.Random(2)
    template = max(TEMPLATES, key=lambda t: len(t.text))
    template_bigrams = bigrams(template.text)
    tokens = template.text.split()

    def generate_noisy_text(rate: float) -> str:
        mutated = (
            rng.choices([word, "", f"{word} x", "y"], [1 - rate, *[rate / 3] * 3])[0]
            for word in tokens
        )
        return " ".join(
            [*rng.choices(tokens, k=300), *mutated, *rng.choices(tokens, k=300)]
        )

    def has_sliding_window_match(text: str) -> bool:
        doc_bigrams = bigrams(text)
        windows = (
            set(doc_bigrams[start : start + len(template_bigrams)])
            for start in range(len(doc_bigrams))
        )
        return any(
            2 * len(window & set(template_bigrams))
            >= 0.8 * (len(window) + len(set(template_bigrams)))
            for window in windows
        )

    texts = [generate_noisy_text(i / 300) for i in range(60)]
    results = by_id(scan_licenses(frame(spark, list(enumerate(texts))), [template]))
    expected_ids = [i for i, text in enumerate(texts) if has_sliding_window_match(text)]
    assert 20 < len(expected_ids) < 60
    assert all(results[doc_id]["license"] for doc_id in expected_ids)


def test_breaks_ties_by_alphabetically_last_identifier(spark):
    templates = [Template(name, "permissive", "free for all") for name in "BCA"]
    assert by_id(scan_licenses(frame(spark, [(1, "Free for all!")]), templates))[1][
        "licenses"
    ] == ["C"]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    results = records(scan_licenses(with_clashing_columns(frame(spark, ODD_ROWS))))
    assert_passed_through(results, ODD_ROWS, replaced=["license"])
    assert all(
        (row["license"], row["dice"], row["licenses"]) == (None, None, [])
        for row in results
    )


def test_handles_empty_inputs_and_rejects_oversized_templates(spark):
    docs = frame(spark, [(1, "All rights reserved.")])
    assert records(scan_licenses(frame(spark, []))) == []
    assert by_id(scan_licenses(docs, []))[1]["licenses"] == []
    with pytest.raises(ValueError, match="characters"):
        scan_licenses(
            docs, [Template("L", "permissive", "x" * (MAX_TEMPLATE_CHARS + 1))]
        )
