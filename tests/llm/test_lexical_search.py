import math
import re
from collections import Counter, defaultdict

import pytest

from argumark.llm import lexical_search
from argumark.llm.lexical_search import search_documents, search_index
from argumark.llm.postings import index_documents
from argumark.session import materialize_parquet
from tests.execution import find_plan_operators, rows_shuffled
from tests.llm.corpus import (
    LONG_TEXT,
    ODD_ROWS,
    frame,
    prose,
    records,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def terms(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_search(docs: list[tuple], items: list[tuple], top_k: int) -> list[tuple]:
    term_counts = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    n_docs = len(term_counts)
    n_terms = sum(doc_tf.total() for _, doc_tf in term_counts)
    doc_freq = Counter(term for _, doc_tf in term_counts for term in doc_tf)
    queries = defaultdict(Counter)
    ranked = []
    for item_id, text in set(items):
        queries[item_id].update(terms(text))

    def score_bm25(query_tf: Counter, doc_tf: Counter) -> int:
        norm = 100 - 25 + 25 * doc_tf.total() * n_docs // n_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1))
            )
            for term in doc_tf
        }
        return sum(
            query_tf[term] * idf[term] * (10**9 * tf // (1000 * tf + 12 * norm))
            for term, tf in doc_tf.items()
        )

    for item_id, query_tf in queries.items():
        top_docs = sorted(
            (-score_bm25(query_tf, doc_tf), doc_id is None, doc_id or 0)
            for doc_id, doc_tf in term_counts
        )[:top_k]
        ranked += [
            (item_id, rank, None if is_null_id else doc_id, -neg_score)
            for rank, (neg_score, is_null_id, doc_id) in enumerate(top_docs, 1)
            if neg_score
        ]
    return sorted(ranked, key=repr)


def as_tuples(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize(("stages", "broadcast_bytes"), [(1, 1 << 20), (4, 0)])
def test_ranking_matches_brute_force_across_stages_bundles_and_blocks(
    spark, monkeypatch, stages, broadcast_bytes
):
    monkeypatch.setattr(lexical_search, "MAX_BROADCAST_BYTES", broadcast_bytes)
    docs = [(i, f"{prose(i, 5 + i % 40)} everywhere") for i in range(300)]
    docs += [
        (i if i % 50 else None, "A copied text, everywhere")
        for i in range(1_150, 1_000, -1)
    ]
    items = [(i, prose(7 * i, 2 + i)) for i in range(18)] + [
        (20, "copied COPIED copied"),
        (21, "everywhere"),
    ]
    index = materialize_parquet(
        index_documents(frame(spark, docs), block_docs=40), "index"
    )
    ranked_df = search_index(
        index, frame(spark, items, ITEMS_SCHEMA), top=5, stages=stages, bundle_items=8
    )
    assert as_tuples(ranked_df) == reference_search(docs, items, 5)
    assert len(find_plan_operators(ranked_df, "FlatMapCoGroupsInArrow")) == stages


def test_postings_are_shuffled_once_for_hundreds_of_queries(spark):
    docs = [(i, prose(i, 12)) for i in range(20)]
    items = [(i, prose(i % 20, 12)) for i in range(300)]
    index = materialize_parquet(index_documents(frame(spark, docs)), "index")
    ranked_df = search_index(index, frame(spark, items, ITEMS_SCHEMA), top=2, stages=1)
    assert as_tuples(ranked_df) == reference_search(docs, items, 2)
    assert rows_shuffled(ranked_df, "counts") == index.count()


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    items = [
        *ODD_ROWS,
        (1, "ÜNÏ Ünï code İ 中文 12"),
        (2, "unheard"),
        (3, LONG_TEXT[-200:]),
    ]
    input_dfs = (
        with_clashing_columns(df)
        for df in (frame(spark, ODD_ROWS), frame(spark, items, ITEMS_SCHEMA))
    )
    ranked_df = search_documents(
        *(
            df.selectExpr("*", "1 AS term", "2 AS rank", "3 AS block")
            for df in input_dfs
        )
    )
    assert ranked_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert as_tuples(ranked_df) == reference_search(list(ODD_ROWS), items, 20)


def test_term_in_every_document_scores_zero(spark):
    docs = spark.range(2_000).selectExpr(
        "id AS doc_id", "if(id = 7, 'the end', 'the') AS text"
    )
    ranked_df = search_documents(
        docs, frame(spark, [(1, "the"), (2, "the end")], ITEMS_SCHEMA)
    )
    assert [row[:3] for row in as_tuples(ranked_df)] == [(2, 1, 7)]


@pytest.mark.parametrize(("docs", "items"), [([], [(1, "word")]), ([(1, "word")], [])])
def test_empty_input_returns_no_rows(spark, docs, items):
    assert (
        records(search_documents(frame(spark, docs), frame(spark, items, ITEMS_SCHEMA)))
        == []
    )
