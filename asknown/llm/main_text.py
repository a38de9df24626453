"""Main content extraction (boilerplate removal) for web pages.

Gradient-boosted trees predict the log odds that each DOM node's subtree contains main text.
Classifying nodes independently could keep a paragraph inside a dropped sidebar, so the extractor
selects the most likely set of nodes in which every selected node's parent is also selected.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from asknown.llm.batches import Columns, map_slices
from asknown.llm.boosting import BoostedTrees
from asknown.llm.page_features import compute_node_features
from asknown.llm.page_layouts import generate_synthetic_pages
from asknown.llm.page_tree import Forest


def train_extractor(
    labeled_pages: Sequence[str], n_trees: int = 80, depth: int = 6
) -> BoostedTrees:
    """Train the node classifier on labeled HTML pages. A few thousand pages are enough.

    ``data-label="main"`` marks the elements that contain the article, and
    ``data-label="boilerplate"`` marks any nested elements that are not part of it.
    """
    forest = Forest.parse(labeled_pages or [""])
    is_main = forest.has("main")[forest.nearest(forest.has("main", "boilerplate"))]
    labels = forest.below(is_main & forest.has("text")) > 0
    return BoostedTrees.fit(compute_node_features(forest), labels, n_trees, depth)


@cache
def starter_extractor() -> BoostedTrees:
    """Return the default model for common layouts. Training is deterministic and takes seconds."""
    return train_extractor(generate_synthetic_pages())


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``.

    Character references are decoded, blocks are joined in document order, and each run of
    whitespace is collapsed to one space. Pages that are null, empty or have no article produce
    empty text. Malformed HTML is parsed on a best-effort basis. Duplicate rows and null ids or URLs
    are processed like any other row. No shuffle is required.
    """
    model_bc = pages.sparkSession.sparkContext.broadcast(model or starter_extractor())

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        return (
            batch["page_id"],
            batch["url"],
            extract_page_texts(batch["html"].to_pylist(), model_bc.value),
        )

    rows = pages.selectExpr(
        "bigint(page_id) page_id", "string(url) url", "string(html) html"
    )
    return map_slices(rows, extract_batch, "page_id long, url string, text string")


def extract_page_texts(pages: Sequence[str | None], model: BoostedTrees) -> list[str]:
    """Extract the main text from each HTML page."""
    forest = Forest.parse(pages)
    is_content = select_content_nodes(
        forest, model.log_odds(compute_node_features(forest))
    )
    text_nodes = np.flatnonzero(is_content & forest.has("text"))
    needs_space = np.diff(np.cumsum(forest.starts_block)[text_nodes], prepend=0) > 0
    fragments = [
        " " * pad + forest.texts[node]
        for node, pad in zip(text_nodes.tolist(), needs_space.tolist())
    ]
    bounds = [*np.searchsorted(text_nodes, forest.roots), len(text_nodes)]
    return [
        " ".join("".join(fragments[start:end]).split())
        for start, end in pairwise(bounds)
    ]


def select_content_nodes(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return a mask of the ancestor-closed set of nodes with the highest total log odds.

    Scores are computed bottom-up as a node's log odds plus its children's positive scores. A node
    is selected if it and all its ancestors have a positive score, so a score of zero excludes it.
    """
    scores = log_odds.tolist()
    parents = forest.parents.tolist()
    for node in reversed(range(len(scores))):
        if scores[node] > 0 and parents[node] != node:
            scores[parents[node]] += scores[node]
    return forest.above(np.array(scores) <= 0) == 0
