"""The HTML pages built here, including their notices and comments, are synthetic test data."""

import html
import math
import re
import time
from collections import Counter
from statistics import mean

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from argumark.llm.main_text import (
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
    compute_token_weights,
)
from argumark.llm.markup import ARTICLE, FURNITURE, RUNS, UNMARKED, WORDS, tokenize
from argumark.llm.queries import html_extraction
from tests.llm.corpus import (
    CLASHING_NAMES,
    LONG_TEXT,
    frame,
    prose,
    records,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id bigint, html string"
LABELLED_SCHEMA = "page_id bigint, html string, known string"
MENU = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(8)) + "</ul>"
)
FIRST, SECOND, THIRD, OTHER = (prose(i, 45) for i in range(4))
BODY = f"<h1>A headline</h1><p>{FIRST} <a href='/x?a>b'>A link</a>.<p>{SECOND}</p><ul><li>One<li>Two</ul><p>{THIRD}"
MAIN_TEXT = f"A headline {FIRST} A link. {SECOND} One Two {THIRD}"
WITHOUT_H1 = BODY.replace("h1>", "h2>")
COMMENTS = f"<p>{OTHER}</p>" * 9
LAYOUTS = [
    f"<header><h1>Site</h1>{MENU}</header><main><article>{BODY}</article>{COMMENTS}</main><aside>{OTHER}</aside>",
    f"<body class='has-sidebar'><div id=cookieNotice>{OTHER}</div><div>{BODY}</div><div id=comments>{COMMENTS}</div>",
    f"<div><div>{MENU}</div><div><div>{BODY}</div></div><div><div>Terms of use</div><div>{MENU}</div></div></div>",
    f"<table><tr><td>{MENU}<td>{BODY}<tr><td class=footer>{OTHER}</table>",
    f"<form action=/><nav>{MENU}</nav><article>{BODY}</article><footer>Imprint</footer></form>",
    f"<article>{BODY}<form>Write to us</form><section><article>{COMMENTS}</article></section></article>",
    f"<div><article><a href=/next>Next</a> Read on</article></div><div>{MENU}</div><div>{BODY}</div>",
    "<article>"
    + BODY.replace("<ul>", f"<p class=ad>{OTHER}<aside>{MENU}</aside><ul>")
    + "</article>",
    "<div>"
    + BODY.replace(
        "<ul>", f"<div class='slot ad-wide'>{MENU}</div><div hidden>{OTHER}</div><ul>"
    )
    + "</div>",
    "<ARTICLE>"
    + BODY.replace(
        "<h1>A headline</h1>", "<header class=entry-header><h1>A headline</h1></header>"
    ),
    f"<title>{OTHER}</title><!-- <p>{OTHER} --><script>a = '</p>{OTHER}'</SCRIPT >{BODY}<style>{OTHER}",
    f"<div>{MENU}</div><div>{MAIN_TEXT.replace(' One', '<br>One')}</div><div class=comments>{COMMENTS}</div>",
    "<div>" + BODY.replace("<h1>A headline</h1>", "A headline") + "</div>",
    f"<article class='post comments-open'>{WITHOUT_H1}</article><div><p>{OTHER}</div>",
    f"<div class='layout sidebar-right'><article>{WITHOUT_H1}</article><div class=sidebar>{COMMENTS}</div></div>",
    f"<form id=page><div class=content-sidebar-wrap><nav>{MENU}</nav><div>{WITHOUT_H1}</div></div></form>",
    f"<div class=sidebar-layout><article>{BODY}</article><div id=comments>{COMMENTS}</div></div>",
    f"<div>{WITHOUT_H1}</div><div class=sidebar><nav>{MENU}</nav>{COMMENTS * 2}</div>",
    f"<div>{BODY}</div><div class=sidebar-right><nav>{MENU}</nav>{COMMENTS * 2}</div>",
    f"<div>{WITHOUT_H1}</div><section id=comment-list><article>{COMMENTS * 2}</article></section>",
]


@pytest.fixture(scope="module")
def sample_pages(data_root) -> list[tuple[int, str, str]]:
    """Return (page_id, html, article text) for each sample page."""
    pages = []
    for row in pq.read_table(data_root / "sf0.01" / "pages.parquet").to_pylist():
        article = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        )
        pages.append(
            (
                row["page_id"],
                row["html"],
                " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split()),
            )
        )
    return pages


def extract_texts(spark, pages: list[str | None], weights) -> list[str]:
    extracted = records(
        extract_main_text(frame(spark, list(enumerate(pages)), PAGES_SCHEMA), weights)
    )
    return [row["text"] for row in sorted(extracted, key=lambda row: row["page_id"])]


def overlap(found: str, wanted: str) -> float:
    """Return the word-level F1 score between the extracted and expected text."""
    found = Counter(found.split())
    wanted = Counter(wanted.split())
    return 2 * (found & wanted).total() / (found.total() + wanted.total())


@given(st.lists(st.integers(-5, 5), max_size=30))
def test_max_subarray_matches_brute_force_and_prefers_first_on_tie(scores):
    start, end, total = find_max_subarray(scores)
    subarrays = [
        (-sum(scores[left:right]), right)
        for right in range(len(scores) + 1)
        for left in range(right + 1)
    ]
    assert (-total, end) == min(subarrays) and total == sum(scores[start:end])


def test_extracts_article_text_from_sample_pages(spark, data_root, sample_pages):
    extracted = {
        row["page_id"]: row
        for row in records(html_extraction(spark, str(data_root / "sf0.01")))
    }
    assert {
        page_id: (row["text"], row["n_chars"]) for page_id, row in extracted.items()
    } == {page_id: (text, len(text)) for page_id, _, text in sample_pages}


@pytest.mark.parametrize("fitted", [False, True])
def test_extracts_main_text_from_unseen_layouts(spark, sample_pages, fitted):
    weights = fit_token_weights(
        frame(spark, sample_pages if fitted else [], LABELLED_SCHEMA)
    )
    assert all(
        (weight > 0) == (name in RUNS) and weight
        for (_, name), weight in weights.items()
    )
    assert extract_texts(spark, LAYOUTS, weights) == [MAIN_TEXT] * len(LAYOUTS)


def test_fitting_on_labels_improves_extraction_without_semantic_tags(
    spark, sample_pages
):
    tag_pattern = re.compile(r'(</?)(?:article|nav|footer|div class="ad")')
    unmarked = [
        (page_id, tag_pattern.sub(r"\1div", page), text)
        for page_id, page, text in sample_pages
    ]
    assert {token.zone for _, page, _ in unmarked for token in tokenize(page)} == {
        UNMARKED
    }
    _, pages, expected = zip(*unmarked[1::2], strict=True)
    baseline = extract_texts(spark, pages, compute_token_weights({}))
    learned = extract_texts(
        spark,
        pages,
        fit_token_weights(frame(spark, unmarked[::2], LABELLED_SCHEMA), "known"),
    )
    match_rates = [
        mean(map(str.__eq__, texts, expected)) for texts in (baseline, learned)
    ]
    print(
        f"exact {match_rates}, overlap {[mean(map(overlap, texts, expected)) for texts in (baseline, learned)]}"
    )
    assert match_rates[0] < match_rates[1] > 0.9
    assert mean(map(overlap, learned, expected)) > 0.98


def test_weights_fitted_on_semantic_tags_generalize_to_unseen_div_only_pages(
    spark, sample_pages
):
    tag_pattern = re.compile(r'(</?)(?:article|nav|footer|div class="ad")')
    pages, expected = zip(
        *(
            (tag_pattern.sub(r"\1div", page), text)
            for _, page, text in sample_pages[1::2]
        ),
        strict=True,
    )
    assert {token.zone for page in pages for token in tokenize(page)} == {UNMARKED}
    learned_weights = fit_token_weights(
        frame(spark, sample_pages[::2], LABELLED_SCHEMA).drop("known")
    )
    baseline, learned = (
        extract_texts(spark, pages, weights)
        for weights in (compute_token_weights({}), learned_weights)
    )
    assert mean(map(str.__eq__, baseline, expected)) < 0.1
    assert mean(map(str.__eq__, learned, expected)) > 0.9


def test_weights_are_smoothed_main_text_proportions(spark):
    page = "<nav><p>a b</p></nav><article><p>c d e</p></article><p>f</p>"
    weights = fit_token_weights(
        frame(
            spark,
            [(1, page), (1, page), (2, "<p>no label</p>"), (3, None)],
            PAGES_SCHEMA,
        )
    )
    assert weights[ARTICLE, WORDS] == pytest.approx((6 + 20 * 0.99) / 26)
    assert weights[FURNITURE, WORDS] == pytest.approx(20 * 0.001 / 24)
    assert weights[UNMARKED, "p"] == pytest.approx(math.log((4 + 20 * 0.7) / 28))


def test_handles_html_entities_whitespace_inline_tags_and_ties(spark):
    cases = {
        "<p>Fish &amp; chips &lt;b&gt; &#233;&#x1F600; &amp;amp; R&D a < b": "Fish & chips <b> é😀 &amp; R&D a < b",
        "<p> One\n\ttwo&nbsp;three </p><p>\n</p><p>four five<br>six</p>": "One two three four five six",
        "<p><b>W</b>ord and an<i>other</i> <a href=x>link</a></p>": "Word and another link",
        "<div>first one</div><div>second one</div>": "first one",
        f"plain &#{'9' * 5_000}; text <a href='cut off": "plain � text",
        f"<nav>{MENU}</nav><article> </article><footer>{OTHER}</footer>": "",
    }
    assert extract_texts(spark, list(cases), compute_token_weights({})) == list(
        cases.values()
    )


def test_heading_anchors_and_code_or_table_classes_are_not_boilerplate(spark):
    cases = {
        "<h2 id=related-work>Related work</h2>": "Related work ",
        "<h2><span id=Market_share>Market share</span></h2>": "Market share ",
        "<pre>x = 1 <span class='token comment'># one</span></pre>": "x = 1 # one ",
        "<table><tr><th class=header>Year<tr><td>2031</table>": "Year 2031 ",
        "<h3 class=share-title>Tell your friends</h3>": "",
    }
    pages = [f"<main><p>{FIRST}</p>{fragment}<p>{SECOND}</main>" for fragment in cases]
    assert extract_texts(spark, pages, compute_token_weights({})) == [
        f"{FIRST} {text}{SECOND}" for text in cases.values()
    ]


@pytest.mark.parametrize(
    "part",
    ["<a ", "<div>x", "<b><nav></b>", "<!--", "<script ", "<p a='", "</i>", "<", "&#1"],
)
def test_tokenizes_malformed_html_in_linear_time(part):
    start_time = time.process_time()
    tokenize(part * 50_000)
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, " \n"),
        (3, "<p>twice"),
        (3, "<p>twice"),
        (4, f"<article><p>{LONG_TEXT}"),
    ]
    pages_df = with_clashing_columns(frame(spark, rows, PAGES_SCHEMA)).withColumns(
        {"text": lit(1), "page": lit(2)}
    )
    extracted = records(extract_main_text(pages_df, fit_token_weights(pages_df)))
    assert sorted(row["text"] for row in extracted) == sorted(
        ["", "", "", "twice", "twice", LONG_TEXT]
    )
    assert all(
        row["n_chars"] == len(row["text"]) and row["page"] == 2 for row in extracted
    )
    assert all(
        row[name] == f"my {name}" for row in extracted for name in CLASHING_NAMES
    )
    assert (
        records(
            extract_main_text(frame(spark, [], PAGES_SCHEMA), compute_token_weights({}))
        )
        == []
    )
