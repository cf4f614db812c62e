"""Synthetic ten-word bylines whose templates are hard to detect. A template may have three variable words."""

import random
from collections import defaultdict
from itertools import combinations, product


def misleading_bylines() -> tuple[list[str], list[str], list[str]]:
    """Return five template lines, a closer non-template match for each, and many unrelated lines with their suffix."""
    slot_values = "aaa", "abc", "acb", "bac", "bca"
    templated = [
        "Posted by {} near {} on {} using our app".format(*values)
        for values in slot_values
    ]
    replaced_words = "near", "on", "using", "on", "near"
    near_matches = [
        line.replace(f" {word}", " other")
        for line, word in zip(templated, replaced_words, strict=True)
    ]
    names = map("".join, product("abcdefghij", repeat=3))
    unrelated = [
        f"Posted by {' '.join(name + suffix for suffix in 'uvwxyz')} our app"
        for name in names
    ]
    return templated, near_matches, unrelated


def random_bylines() -> list[str]:
    """Generate distinct lines with a common suffix, from a vocabulary so small that some form templates by chance."""
    rng = random.Random(3)
    lines = (
        " ".join(["Posted by", *rng.choices("abcde", k=6), "our app"])
        for _ in range(160)
    )
    return list(dict.fromkeys(lines))


def brute_force_templates(lines: list[str]) -> list[list[int]]:
    """Return the line indices of each template with at least five lines, trying every set of variable positions."""
    templates = defaultdict(list)
    for slots, (line_no, line) in product(
        combinations(range(2, 10), 3), enumerate(lines)
    ):
        templates[
            tuple(
                None if pos in slots else word for pos, word in enumerate(line.split())
            )
        ].append(line_no)
    return [line_nos for line_nos in templates.values() if len(line_nos) >= 5]
