"""Tests that the extractor keeps article text and removes boilerplate on unseen pages.

The inline HTML pages are synthetic test data.
"""

import html
import re
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector

from clickmill.llm import queries
from clickmill.llm.corpus import read_corpus_table
from clickmill.llm.html_extraction import (
    ExtractorTrainingConfig,
    decode,
    extract_main_text,
    fit_extractor,
    layout_extractor,
)
from clickmill.llm.page_features import node_features
from clickmill.llm.page_layouts import generate_synthetic_pages, make_page
from clickmill.llm.page_trees import parse_pages
from clickmill.sources.tables import create_local_df
from tests.llm.support import add_conflicting_columns
from tests.support import collect_sorted_rows

TITLE = "The harbour reopens"
FIRST_PARAGRAPH = "After two years of repairs, the old harbour opened again on Monday, and the first ferry left at dawn."
SECOND_PARAGRAPH = "Fishermen said the new quay is safer, though some of them still miss the wooden sheds that stood there."
THIRD_PARAGRAPH = "The council expects more visitors this summer, and plans to add a second daily crossing in June."
ARTICLE_BLOCKS = [
    TITLE,
    FIRST_PARAGRAPH,
    "What changes",
    SECOND_PARAGRAPH,
    "A longer pier",
    "New lights",
    THIRD_PARAGRAPH,
]

ARTICLE_TEMPLATE = (
    f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p>{{inside}}<h2>What changes</h2><p>{SECOND_PARAGRAPH}</p>"
    f"<ul><li>A longer pier<li>New lights</ul><p>{THIRD_PARAGRAPH}</p>"
)
NAV_LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a></li>'
        for name in ("Home", "Local news", "Sport")
    )
    + "</ul>"
)
READER_COMMENT = "I have lived here for forty years, and I never thought that they would finish it. Well done to all."
COOKIE_NOTICE = (
    "We use cookies to improve your visit. By going on, you agree to our use of them."
)
COPYRIGHT_NOTICE = "© 2020 The Coastal Paper. All rights reserved."

PAGES = {
    "semantic": f"""<header><a href="/">Paper</a><nav>{NAV_LINKS}</nav></header><main><article>
        {ARTICLE_TEMPLATE.format(inside='<aside>Read our guide to the best beaches, updated for this year.</aside>')}</article>
        <section id="comments"><h2>Comments</h2>{f'<article><b>Kim</b><p>{READER_COMMENT}</p></article>' * 6}</section></main>
        <form><label>Your address</label><input><button>Send</button></form><footer><p>{COPYRIGHT_NOTICE}</p></footer>""",
    "named": f"""<div class="cookieBanner"><p>{COOKIE_NOTICE}</p></div><div id="top-menu">{NAV_LINKS}</div>
        <div class="has-sidebar">
        <div class="post-body">{ARTICLE_TEMPLATE.format(inside='<div class="ad-slot">Cheap flights, book today.</div>')}</div>
        <div class="sidebar"><p>{READER_COMMENT}</p>{NAV_LINKS}</div></div>
        <div class="comment-list">{f'<div class="comment-content"><p>{READER_COMMENT}</p></div>' * 3}</div>
        <div id="footer">{COPYRIGHT_NOTICE}</div>""",
    "nameless": f"""<div class="a1">{NAV_LINKS}</div><div class="b2"><div class="c3">{ARTICLE_TEMPLATE.format(inside='')}</div>
        <div class="d4">{f'<div class="e5"><a href="/u">Kim</a><p>{READER_COMMENT}</p><a href="#">Reply</a></div>' * 4}</div>
        </div><div class="f6"><h3>Most read</h3>{NAV_LINKS}</div><div class="g7">{COPYRIGHT_NOTICE}</div>""",
    "table": f"<table><tr><td>{NAV_LINKS}<td>{ARTICLE_TEMPLATE.format(inside='')}<td>{NAV_LINKS}</table><center>{COPYRIGHT_NOTICE}</center>",
}


@pytest.fixture(scope="module")
def extractor(spark):
    return layout_extractor(spark)


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a &amp;amp;&#x41; <b>b</b>c\n d<br>e<p>f", ["a &amp;A bc d e", "f"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c --><![if x]>seen',
            ["seen"],
        ),
        (
            '<div>a<div hidden>x</div><i style="display: none">y</i><select><option>z</select></span>b</div>',
            ["ab"],
        ),
        (
            "<div>before<p>inner</p>after<hr>ruled</div>",
            ["before", "inner", "after", "ruled"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["references", "unseen", "hidden", "order", "deep"],
)
def test_parse_pages_extracts_visible_text_blocks(markup, blocks):
    assert [text for text in parse_pages([markup])[1] if text] == blocks


# Synthetic test markup, malformed on purpose.
MALFORMED_PAGES = {
    "endless reference": (
        f"<p class='&#{'9' * 5000};'>a &#{'9' * 5000}; &#{'0' * 5000}65;",
        ["a \ufffd A"],
    ),
    "endless tags": ("<p>kept" + "<a " * 100_000, ["kept"]),
    "endless comments": ("<p>kept" + "<!--" * 100_000, ["kept"]),
    "empty comment": ("<p>a<!-->b", ["ab"]),
    "ampersand at the end": ("\ufeff<p>R&D", ["R&D"]),
    "bracket at the end": ("<p>1 <", ["1 <"]),
    "formatting over blocks": (
        "<body><font><p>one</font> two</body> three</p>",
        ["one two three"],
    ),
    "nested in hidden": ("<p>a<span hidden><span>x</span>y</span>b", ["ab"]),
    "wrong heading": ("<div><h2>a</h3>b</div>", ["a", "b"]),
    "stray ends": ("<div>a</br>b</p>c</div>", ["a b", "c"]),
    "fallbacks": (
        "<noframes>x</noframes><noembed>y</noembed><datalist><option>z</datalist>a",
        ["a"],
    ),
}


@pytest.mark.parametrize(
    ("markup", "blocks"), MALFORMED_PAGES.values(), ids=MALFORMED_PAGES
)
def test_malformed_html_matches_browser_rendering(markup, blocks):
    assert [text for text in parse_pages([markup, "<p>next page"])[1] if text] == [
        *blocks,
        "next page",
    ]


def test_unclosed_link_ends_at_next_link():
    assert parse_pages(['<p><a href="/1">one<a href="/2">two</a> plain'])[
        0
    ].link_chars.sum() == len("onetwo")


def test_decode_finds_optimal_consistent_labeling():
    rng = Random(0)
    for _ in range(100):
        parents = [0, *(rng.randrange(node) for node in range(1, 8))]
        children = [
            [child for child in range(1, 8) if parents[child] == node]
            for node in range(8)
        ]
        log_odds = [rng.uniform(-3, 3) for _ in parents]
        valid_labelings = (
            labels
            for labels in product([False, True], repeat=8)
            if all(
                label == any(labels[child] for child in child_ids)
                for label, child_ids in zip(labels, children)
                if child_ids
            )
        )
        expected = max(valid_labelings, key=lambda labels: np.dot(labels, log_odds))
        assert (
            tuple(decode(parents, [not child_ids for child_ids in children], log_odds))
            == expected
        )


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_handwritten_layouts(extractor, layout):
    assert extractor.main_texts([PAGES[layout]])[0].split("\n") == ARTICLE_BLOCKS


def test_precision_and_recall_on_held_out_layouts(extractor):
    pages, expected = zip(*map(make_page, range(1_000_000, 1_000_300)))
    actual, expected = (
        set("\n".join(texts).split("\n"))
        for texts in (extractor.main_texts(list(pages)), expected)
    )
    matched_chars = sum(map(len, actual & expected))
    assert matched_chars > 0.98 * sum(map(len, actual)) and matched_chars > 0.98 * sum(
        map(len, expected)
    )


def test_extractor_predictions_match_saved_spark_model(spark, tmp_path):
    training_df = generate_synthetic_pages(spark, 20)
    model_path = str(tmp_path / "model")
    assert fit_extractor(training_df.limit(0), model_path).main_texts(
        [PAGES["semantic"]]
    ) == [""]

    small_extractor = fit_extractor(
        training_df, model_path, ExtractorTrainingConfig(trees=3, depth=4)
    )
    features = node_features(parse_pages(list(PAGES.values()))[0])
    nodes_df = create_local_df(
        spark, enumerate(features.tolist()), "node int, features array<double>"
    )
    predictions_df = GBTClassificationModel.load(model_path).transform(
        nodes_df.withColumn("features", array_to_vector("features"))
    )
    expected_probs = [
        probability[1]
        for _, probability in sorted(
            predictions_df.select("node", "probability").collect()
        )
    ]
    assert 1 / (1 + np.exp(-small_extractor.predict(features))) == pytest.approx(
        expected_probs
    )


def test_extract_main_text_handles_edge_cases(spark, extractor):
    paragraphs = [f"{FIRST_PARAGRAPH} Part {i}." for i in range(20_000)]
    long_page = f"<nav>{NAV_LINKS}</nav><article><h1>{TITLE}</h1><p>{'<p>'.join(paragraphs)}</article>"
    rows = [
        (None, None, "old"),
        *[(1, "", "old")] * 2,
        (2, f"<nav>{NAV_LINKS}</nav>", "old"),
        (3, long_page, "old"),
    ]
    pages_df = add_conflicting_columns(
        create_local_df(spark, rows, "page_id bigint, html string, text string")
    )
    expected = [
        (None, ""),
        (1, ""),
        (1, ""),
        (2, ""),
        (3, "\n".join([TITLE, *paragraphs])),
    ]
    assert (
        collect_sorted_rows(extract_main_text(pages_df, extractor), "page_id", "text")
        == expected
    )
    assert collect_sorted_rows(extract_main_text(pages_df.limit(0), extractor)) == []


def test_page_texts_match_article_element_text(spark, large_data):
    def extract_article_text(markup: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|b|br)>",
            re.search("<article>(.*)</article>", markup, re.DOTALL)[1],
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = collect_sorted_rows(
        read_corpus_table(spark, large_data, "pages"), "page_id", "html"
    )
    expected = [(page_id, extract_article_text(page)) for page_id, page in pages]
    assert (
        collect_sorted_rows(queries.page_texts(spark, large_data), "page_id", "text")
        == expected
    )
