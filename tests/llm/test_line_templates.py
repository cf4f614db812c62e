import math
import random
from collections import defaultdict
from itertools import product

import pytest

from argumark.llm import line_templates
from argumark.llm.line_templates import drop_recurring_lines
from tests.llm.bylines import random_bylines, brute_force_templates, misleading_bylines
from tests.llm.corpus import (
    ODD_ROWS,
    assert_passed_through,
    by_id,
    frame,
    prose,
    records,
    with_clashing_columns,
    words,
)

NAMES = ("ada", "bo", "cy", "di", "ed", "flo")


def test_replaces_variable_fields_with_wildcards_and_keeps_other_lines(spark):
    notice = words("notice", 40)
    rows, expected_lines = [], {}
    for i, name in enumerate(NAMES):
        # These share a leaf with the first two templates, but too few of their tokens match.
        expected_lines[i] = [
            prose(i),
            "",
            f"Posted by {name} {name}s {name}t {name}u {name}v",
            f"{i} {i}.5",
            " \t",
        ]
        boilerplate = [
            f"Posted by {name} on 2031-0{i}-11 in News",
            f"Posted  by\tthe editors for {name} only\r",
            f"Write to {name}@mail.test",
            " ".join([*notice[:20], name, *notice[21:]]),
            "Home",
        ]
        rows.append(
            (
                i,
                "\n".join(
                    line
                    for pair in zip(boilerplate, expected_lines[i], strict=True)
                    for line in pair
                ),
            )
        )
    cleaned = by_id(drop_recurring_lines(frame(spark, rows)))
    templates = [
        "Posted by <*> on <*> in News",
        "Posted by the editors for <*> only",
        "Write to <*>",
        " ".join([*notice[:20], "<*>", *notice[21:]]),
        "Home",
    ]
    for i, lines in expected_lines.items():
        assert (cleaned[i]["text"], cleaned[i]["n_lines"], cleaned[i]["n_dropped"]) == (
            "\n".join(lines),
            10,
            5,
        )
        assert cleaned[i]["dropped"] == [
            {"line_no": 2 * j, "template": text} for j, text in enumerate(templates)
        ]


def detect_templates(spark, lines: list[str]) -> list[str | None]:
    """Put each line in a separate document and return its template, or None if the line is not dropped."""
    rows = [(i, f"{line}\n{i}") for i, line in enumerate(lines)]
    cleaned = by_id(drop_recurring_lines(frame(spark, rows), max_loss=1))
    return [
        next((dropped["template"] for dropped in cleaned[i]["dropped"]), None)
        for i in range(len(lines))
    ]


def values(prefix: str, count: int) -> list[str]:
    """Generate distinct words using letter suffixes, since digits would be masked."""
    return [prefix + "".join(letters) for letters in product("abcdefghij", repeat=2)][
        :count
    ]


@pytest.mark.parametrize("side", [5, 100])
def test_fields_stay_variable_regardless_of_value_frequency(spark, side):
    # The bylines are synthetic.
    template = "Posted by {} in {} via the mobile app"
    lines = [
        template.format(*pair)
        for pair in product(values("name", side), values("town", side))
    ]
    assert (
        detect_templates(spark, lines).count(template.format("<*>", "<*>"))
        == side * side
    )


def test_templates_in_same_leaf_can_share_field_values(spark):
    # The bylines are synthetic. Each name is more frequent than any template except the full cross product's.
    names = values("name", 20)
    towns = values("town", 20)
    cases = [
        (
            f"Sent by {{}} in {{}} {word} {word} {word} {word}",
            product(names[:5], towns[:5]),
        )
        for word in NAMES
    ]
    cases += [("Posted by {} in {} via the mobile app", product(names, towns))]
    cases += [
        (
            "Posted by {} near {} using our web form",
            zip(names[:5], towns[:5], strict=True),
        )
    ]
    lines = {
        template.format(*pair): template.format("<*>", "<*>")
        for template, pairs in cases
        for pair in pairs
    }
    lines |= {
        f"Seen by {name} and {other} in {town}": None
        for name, other, town in product(NAMES[:2], "xy", "uv")
    }
    assert detect_templates(spark, list(lines)) == list(lines.values())


def test_similarity_is_fraction_of_matching_tokens_at_any_length(spark):
    cases = [
        (16, range(3, 16, 4), True),
        (18, (3, 9, 15), True),
        (48, range(5, 48, 9), True),
    ]
    cases += [(1_000, range(100, 1_000, 3), True), (1_001, range(100, 1_001, 3), False)]
    lines = {}
    for length, wildcard_positions, is_recurring in cases:
        template = " ".join(
            "<*>" if i in wildcard_positions else word
            for i, word in enumerate(words(length, length))
        )
        lines |= {
            template.replace("<*>", name): template if is_recurring else None
            for name in NAMES
        }
    assert detect_templates(spark, list(lines)) == list(lines.values())


def reference_search(lines: list[list[str]]) -> set[int]:
    """Brute-force the indices of lines that match four others in their leaf at the same 70% of token positions."""
    leaves = defaultdict(list)
    for i, line in enumerate(lines):
        leaves[len(line), *line[:2]].append(i)

    def can_form_cluster(
        positions: set[int], candidates: list[set[int]], n_needed: int, min_overlap: int
    ) -> bool:
        overlaps = [
            common
            for candidate in candidates
            if len(common := positions & candidate) >= min_overlap
        ]
        return not n_needed or any(
            can_form_cluster(overlap, overlaps[j + 1 :], n_needed - 1, min_overlap)
            for j, overlap in enumerate(overlaps)
        )

    def is_recurring(i: int, leaf: list[int]) -> bool:
        line, positions = lines[i], range(len(lines[i]))
        candidates = [
            {pos for pos in positions if lines[j][pos] == line[pos]}
            for j in leaf
            if j != i
        ]
        return can_form_cluster(
            set(positions), candidates, 4, math.ceil(7 * len(line) / 10)
        )

    return {i for leaf in leaves.values() for i in leaf if is_recurring(i, leaf)}


def generate_template_families(seed: int) -> list[list[str]]:
    """Generate lines from templates that share leaves and tokens, with low-cardinality fields and random edits."""
    rng = random.Random(seed)
    lines = []
    last_by_length = {}
    for _ in range(150):
        length = rng.choice([4, 6, 9, 14, 20, 45, 90])
        template = last_by_length.get(length) or [
            "In",
            "the",
            *rng.choices(values("w", 100), k=length - 2),
        ]
        template = last_by_length[length] = template[:2] + [
            rng.choice([word, *values("w", 100)[:2]]) for word in template[2:]
        ]
        wildcard_positions = rng.sample(
            range(2, length), rng.randint(0, int(0.35 * length))
        )
        pool = values("v", rng.choice([3, 10, 100]))
        for _ in range(rng.randint(2, 14)):
            edit_positions = [
                *wildcard_positions,
                *rng.sample(range(2, length), rng.choice([0, 0, 1, 2])),
            ]
            lines.append(
                [
                    rng.choice(pool) if pos in edit_positions else word
                    for pos, word in enumerate(template)
                ]
            )
    return lines


def test_recall_against_brute_force_within_each_leaf(spark):
    lines = generate_template_families(1)
    detected = {
        i
        for i, template in enumerate(
            detect_templates(spark, list(map(" ".join, lines)))
        )
        if template
    }
    expected = reference_search(lines)
    print(
        f"found {len(detected)} of {len(expected)} recurring lines among {len(lines)}"
    )
    assert len(lines) / 3 < len(expected) < len(lines)
    assert detected <= expected
    assert len(detected) >= 0.95 * len(expected)


def test_detects_rare_template_in_same_cell_as_common_template(spark):
    # The bylines are synthetic. The two templates share their only run of constant tokens.
    common = "Posted by {} in {} via the mobile app"
    rare = "Posted by {} near {} using the mobile app"
    lines = {
        common.format(*pair): common
        for pair in product(values("name", 40), values("town", 40))
    }
    lines |= {rare.format(f"{name}s", f"{name}ton"): rare for name in NAMES[:5]}
    assert detect_templates(spark, list(lines)) == [
        template.format("<*>", "<*>") for template in lines.values()
    ]


def test_detects_rare_template_among_unrelated_lines_in_same_cell(spark):
    # The bylines are synthetic. All end in the template's only run of constant tokens.
    template = "Posted by {} near {} using the mobile app"
    pairs = product(values("x", 50), values("y", 40))
    unrelated = [
        f"Posted by {x}{y} {y}{x} {x}-{y} {y}-{x} the mobile app" for x, y in pairs
    ]
    lines = [*unrelated, *(template.format(name, f"{name}ton") for name in NAMES[:5])]
    assert (
        detect_templates(spark, lines)
        == [None] * len(unrelated) + [template.format("<*>", "<*>")] * 5
    )


def test_large_cell_of_random_lines_matches_brute_force(spark):
    # The bylines are synthetic. Token frequencies are roughly uniform, so no single token identifies a template.
    rng, pool = random.Random(2), values("w", 14)
    lines = [
        ["Posted", "by", *rng.choices(pool, k=4), "the", "mobile", "app"]
        for _ in range(400)
    ]
    detected = {
        i
        for i, template in enumerate(
            detect_templates(spark, list(map(" ".join, lines)))
        )
        if template
    }
    assert 0 < len(detected) < len(lines)
    assert detected == reference_search(lines)


def test_detects_template_in_large_cell_despite_misleading_nearest_neighbours(spark):
    matching, distractors, unrelated = misleading_bylines()
    expected = ["Posted by <*> near <*> on <*> using our app"] * len(matching) + [
        None
    ] * len(distractors)
    assert detect_templates(spark, matching + distractors + unrelated) == expected + [
        None
    ] * len(unrelated)


@pytest.mark.parametrize("part_shapes", [3, 48, 1_000])
def test_dropped_lines_do_not_depend_on_cell_partitioning(
    spark, monkeypatch, part_shapes
):
    monkeypatch.setattr(line_templates, "_PART_SHAPES", part_shapes)
    lines = random_bylines()
    detected = {
        i for i, template in enumerate(detect_templates(spark, lines)) if template
    }
    assert 0 < len(detected) < len(lines)
    assert detected == set().union(*brute_force_templates(lines))


def test_detects_long_template_regardless_of_wildcard_positions(spark):
    # The line is synthetic. Each of its twelve segments starts with a variable field.
    template = " ".join(
        "<*>" if i % 5 == 2 else word for i, word in enumerate(words("long", 62))
    )
    assert detect_templates(
        spark, [template.replace("<*>", name) for name in NAMES]
    ) == [template] * len(NAMES)


def test_breaks_template_ties_by_earliest_wildcard(spark):
    lines = [
        "a b c d",
        *(f"a b {name} d" for name in NAMES),
        *(f"a b c {name}" for name in NAMES),
    ]
    assert detect_templates(spark, lines) == ["a b <*> d"] * 7 + ["a b c <*>"] * 6


def test_keeps_one_near_duplicate_and_counts_whitespace_variants_as_one_text(spark):
    article, spaced = (
        "\n".join(prose(f"{name} {i}") for i in range(8))
        for name in ("edited", "spaced")
    )
    near_duplicates = {
        i: article.replace(line, line + NAMES[i])
        for i, line in enumerate(article.split("\n")[:6])
    }
    whitespace_variants = {
        10 + i: spaced.replace("\n", " " * i + "\n") + "\n" * i for i in range(6)
    }
    pages = {20 + i: f"{prose(i)}\nBack to top" for i in range(6)}
    cleaned = by_id(
        drop_recurring_lines(
            frame(spark, list((near_duplicates | whitespace_variants | pages).items()))
        )
    )
    assert [cleaned[doc_id]["text"] for doc_id in near_duplicates] == [
        near_duplicates[0],
        "",
        "",
        "",
        "",
        "",
    ]
    assert all(
        cleaned[doc_id]["text"] == text for doc_id, text in whitespace_variants.items()
    )
    assert all(cleaned[doc_id]["text"] == prose(doc_id - 20) for doc_id in pages)


def test_only_distinct_texts_count_towards_recurrence(spark):
    rows = [
        (doc_id, f"{prose(doc_id)}\nIn four texts\nIn four texts")
        for doc_id in range(4)
    ]
    rows += [
        (doc_id, f"In five texts\n{prose(doc_id)}\nIn five texts")
        for doc_id in range(10, 15)
    ]
    rows += [(doc_id, f"{prose('copied')}\nCopied often") for doc_id in range(20, 320)]
    cleaned = by_id(drop_recurring_lines(frame(spark, rows)))
    changed = {
        doc_id: row["text"] for doc_id, row in cleaned.items() if row["n_dropped"]
    }
    assert changed == {doc_id: prose(doc_id) for doc_id in range(10, 15)}
    assert all(
        cleaned[doc_id]["text"] == text
        for doc_id, text in rows
        if not 10 <= doc_id < 15
    )


def test_first_text_keeps_its_lines_with_null_and_duplicate_ids(spark):
    rows = [
        (None, "Menu\na"),
        (7, "Menu\nb"),
        (8, "c\nMenu"),
        (8, "Menu\nd"),
        (8, "Menu\nd"),
        (9, "Menu"),
    ]
    rows += [(10, "Menu\nb")]
    cleaned = records(drop_recurring_lines(frame(spark, rows), max_loss=0))
    assert sorted(row["text"] for row in cleaned) == [
        "",
        "Menu\nb",
        "Menu\nb",
        "a",
        "c",
        "d",
        "d",
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        *ODD_ROWS,
        (108, "\n".join(words("many lines", 20_000))),
        (109, "y" * 100_000 + " 1"),
    ]
    cleaned = records(drop_recurring_lines(with_clashing_columns(frame(spark, rows))))
    assert_passed_through(cleaned, rows, replaced=[])
    assert all(
        row["n_lines"] == (0 if row["text"] is None else row["text"].count("\n") + 1)
        for row in cleaned
    )
    assert all((row["n_dropped"], row["dropped"]) == (0, []) for row in cleaned)


def test_empty_input_returns_no_rows(spark):
    assert records(drop_recurring_lines(frame(spark, []))) == []
