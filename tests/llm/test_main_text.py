"""Tests for main text extraction. All inline HTML pages are synthetic."""

from __future__ import annotations

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from asknown.llm import queries
from asknown.llm.boosting import BoostedTrees
from asknown.llm.main_text import (
    select_content_nodes,
    extract_main_text,
    extract_page_texts,
    starter_extractor,
)
from asknown.llm.page_tree import Forest
from asknown.llm.tables import SCHEMAS
from tests.llm.brute_force import to_multiset

FIRST_PARAGRAPH = (
    "The council met on Tuesday to discuss the bridge, which has been closed since spring. "
    * 3
)
SECOND_PARAGRAPH = (
    "Engineers expect the repairs to take a year, and a ferry will run in the meantime. "
    * 4
)
BODY = f"<h1>Bridge stays shut</h1>\n<p>{FIRST_PARAGRAPH}</p>\n<p>Why?</p>\n<p>{SECOND_PARAGRAPH}</p>"
ARTICLE = " ".join(
    f"Bridge stays shut {FIRST_PARAGRAPH} Why? {SECOND_PARAGRAPH}".split()
)
COMMENT_TEXT = (
    "I have crossed that bridge every day for thirty years and never seen it so bad. "
    * 5
)
LINKS = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a><li><a href='/us'>About</a></ul>"
COMMENT = f"<div><a href='/u/1'>reader</a></div><p>{COMMENT_TEXT}</p>"
HTML_FRAGMENTS = [
    *'<>"= x',
    "<p>",
    "</p>",
    "<li>",
    "<div>",
    "</div>",
    "<i class=ad>",
    "</i>",
    "<!",
    "<hr>",
]

LAYOUTS = {
    "semantic": f"""<header><h1>Town Crier</h1><nav>{LINKS}</nav></header><main>
        <article>{BODY}</article>
        <section id=comments>{f"<article>{COMMENT}</article>" * 9}</section>
        </main><aside><p>{COMMENT_TEXT}</p></aside><footer>All rights reserved.</footer>""",
    "class names": f"""<div id="cookieBar">We use cookies. <button>OK</button></div>
        <div class="site has-sidebar"><div class="top-menu">{LINKS}</div>
        <div class="post-body">{BODY}</div><div class="sidebar"><p>{COMMENT_TEXT}</p></div>
        <div class="comment-list"><div class="comment-body">{COMMENT}</div></div></div>""",
    "no clues": f"""<div>{LINKS}</div><div><div>{BODY}</div><div>{f"<div>{COMMENT}</div>" * 3}</div>
        </div><div>Printed in town. <a href='/legal'>Legal</a></div>""",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}</table><div><a href='/'>Back to top</a></div>",
    "form around all": f"""<form><nav>{LINKS}</nav><div id=content>{BODY}</div>
        <div class=footer>Printed in town.</div></form>""",
    "inserts": f"""<nav>{LINKS}</nav><article><h1>Bridge stays shut</h1><p>{FIRST_PARAGRAPH}
        <div class="ad-slot">Buy a boat today</div><p>Why?<aside>Read also: ferries</aside>
        <form><p>Get our letter.</p><input><button>Go</button></form><p hidden>Draft<p>{SECOND_PARAGRAPH}
        <div class="share"><a href='/s'>Share</a></div>
        <div class=comments>{COMMENT}</div></article>""",
    "two halves": f"""<nav>{LINKS}</nav><div><div><h1>Bridge stays shut</h1><p>{FIRST_PARAGRAPH}</div>
        <div class=advert>Buy a boat</div><div><p>Why?<p>{SECOND_PARAGRAPH}</div></div>
        <footer>End</footer>""",
    "teasers": f"""<div class=story>{BODY}</div><div>
        {"<article><h3><a href='/t'>Ferry is late</a></h3><p>It is late again.</article>" * 4}
        </div>""",
    "nothing else": BODY,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_texts([LAYOUTS[layout]], starter_extractor()) == [ARTICLE]


def test_strips_markup_and_decodes_html_entities():
    page = f"""<!DOCTYPE html><title>No</title><style>p {{}}</style><ARTICLE data-x="a>b">
        <script>if (a < b) write("</p>No")</SCRIPT><!-- <p>No</p> -->{BODY}
        <p>un<b>broken</b> <i>word</i>,\n\tnew<br>line<p>1 < 2 &amp;lt; &#x1F642;&#00000000065;
        &#{"9" * 5000};</article>"""
    expected = f"{ARTICLE} unbroken word, new line 1 < 2 &lt; 🙂A \ufffd"
    assert extract_page_texts([page], starter_extractor()) == [expected]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=14).map("".join), st.randoms()
)
def test_node_selection_maximizes_score_without_orphan_nodes(page, rng):
    forest = Forest.parse([page])
    log_odds = np.array([rng.uniform(-1, 1) for _ in forest.parents])
    all_masks = np.array(list(product([False, True], repeat=len(log_odds))))
    valid_masks = all_masks[(all_masks <= all_masks[:, forest.parents]).all(axis=1)]
    selected_mask = select_content_nodes(forest, log_odds)
    assert (selected_mask <= selected_mask[forest.parents]).all()
    assert selected_mask @ log_odds == pytest.approx((valid_masks @ log_odds).max())


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(10).uniform(-1, 1, (4000, 3)).astype(np.float32)
    labels = features[:, 0] * features[:, 1] > 0.1
    model = BoostedTrees.fit(features[:3000], labels[:3000], n_trees=40, depth=4)
    assert np.mean((model.log_odds(features[3000:]) > 0) == labels[3000:]) > 0.95


def test_handles_edge_case_rows(cluttered):
    expected_by_page = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav><footer>Printed in town.</footer>": "",
        f"<article>{BODY}<script>never closed": ARTICLE,
        f"{'<div>' * 20_000}<article>{BODY}</article>": ARTICLE,
        f"<article>{BODY}{'<p>And more of it.' * 30_000}": ARTICLE
        + " And more of it." * 30_000,
    }
    rows = [(n or None, None, page) for n, page in enumerate(expected_by_page)] * 2
    result_df = extract_main_text(cluttered(rows, SCHEMAS["pages"]))
    assert to_multiset(result_df) == to_multiset(
        (page_id, url, expected_by_page[page]) for page_id, url, page in rows
    )
    assert extract_main_text(cluttered([], SCHEMAS["pages"])).collect() == []


def test_main_text_query_extracts_article_from_each_sample_page(spark, sample_dir):
    expected = []
    for page_id, url, page in spark.read.parquet(
        f"{sample_dir}/pages.parquet"
    ).collect():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(queries.page_main_texts(spark, sample_dir)) == to_multiset(
        expected
    )
