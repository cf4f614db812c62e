from collections import Counter, defaultdict
from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from argumark.llm.anchors import iter_anchor_runs, count_anchors, iter_blocks
from tests.llm.corpus import prose

# A tiny vocabulary produces repeated windows, self-overlaps and ties for the minimum hash.
TEXTS = st.lists(
    st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=24).map(b" ".join),
    max_size=5,
)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(TEXTS, st.integers(1, 9))
def test_duplicate_windows_share_anchor_counted_multiple_times(texts, window):
    for (block,) in iter_blocks(zip(texts), window):
        anchors, counts, offsets = count_anchors(block, window)
        totals, anchors_by_window = Counter(
            anchors.repeat(counts).tolist()
        ), defaultdict(list)
        for words, runs, (start, end) in zip(
            block, iter_anchor_runs(block, window), pairwise(offsets), strict=True
        ):
            assert [runs] == list(iter_anchor_runs([words], window))
            assert {anchor for anchor, _, _ in runs} == set(anchors[start:end])
            windows = [
                (pos, anchor)
                for anchor, run_start, run_end in runs
                for pos in range(run_start, run_end)
            ]
            assert [pos for pos, _ in windows] == list(range(len(words) - window + 1))
            for pos, anchor in windows:
                anchors_by_window[tuple(words[pos : pos + window])].append(anchor)
        assert all(
            len(set(group)) == 1 and totals[group[0]] >= len(group)
            for group in anchors_by_window.values()
        )


def test_text_without_repeats_has_sparse_unique_anchors():
    words = [b"%d" % number for number in range(5_000)]
    anchors, counts, _ = count_anchors([words[:2_000], words[2_000:]], 35)
    assert len(set(anchors)) == counts.sum() < len(words) / 10


def test_blocks_include_all_rows_with_a_full_window():
    rows = [(prose(doc_id, doc_id % 70).encode(), doc_id) for doc_id in range(1_400)]
    blocks = list(iter_blocks(rows, 35))
    assert len(blocks) > 1
    expected = [(text.split(), doc_id) for text, doc_id in rows if doc_id % 70 >= 35]
    assert [row for block in blocks for row in zip(*block, strict=True)] == expected
