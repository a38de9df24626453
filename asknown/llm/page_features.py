"""Per-node features for the content extraction model."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from asknown.llm.page_tree import ELEMENT_CATEGORIES, Forest

# Categories of the boilerplate elements that surround an article.
CONTEXT_CATEGORIES = "menu header footer sidebar notice advert form comments links control hidden".split()


def compute_node_features(forest: Forest) -> np.ndarray:
    """Return a ``[node, feature]`` matrix. Features are computed independently for each page."""
    parents = forest.parents
    nodes = np.arange(len(forest.parents))
    page = np.searchsorted(forest.roots, nodes, "right") - 1
    root = forest.roots[page]
    is_text = forest.has("text")
    node_chars = pc.utf8_length(
        pc.utf8_trim_whitespace(pa.array(forest.texts))
    ).to_numpy()
    chars = forest.below(node_chars)
    n_elements = forest.below(~is_text)

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    # An element that looks like boilerplate but wraps the article, such as <div class="has-ads">
    # or a form around the whole page, is not evidence that its contents are boilerplate.
    wraps_article = forest.below(forest.has("headline", "landmark")) > forest.has(
        "landmark"
    )
    wraps_article &= (forest.below(forest.has("headline")) > 0) | ~forest.has(
        "comments"
    )
    is_boilerplate = (
        forest.has(*CONTEXT_CATEGORIES) & ~wraps_article & (chars < chars[root])
    )
    boilerplate_depth = forest.above(is_boilerplate)

    # Prose is non-link text outside boilerplate. It is attributed to its paragraph's container.
    node_prose = np.where(
        boilerplate_depth == 0, np.maximum(node_chars - forest.link_chars, 0), 0
    )
    prose = forest.below(node_prose)
    container = forest.nearest(
        ~forest.has("text", "inline", "heading", "paragraph", "list")
    )
    container_prose = np.bincount(container, node_prose, len(nodes))
    max_prose = np.maximum.reduceat(container_prose, forest.roots)[page]
    is_best_container = (container_prose == max_prose) & (container_prose > 0)
    is_headline = forest.has("headline") & (boilerplate_depth == 0) & (prose > 0)
    is_landmark = forest.has("landmark") & (boilerplate_depth == 0)
    is_headline_container = np.bincount(container, is_headline, len(nodes)) > 0

    def sum_preceding(values: np.ndarray, start: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[start]

    depth = forest.above(np.ones(len(nodes), bool))
    n_children = np.bincount(parents, nodes != parents, len(nodes))
    # Siblings are similar if they have the same flags and child count, e.g. user comments.
    signatures = (
        parents << 32 | forest.marks << 6 | np.minimum(n_children, 63).astype(np.int64)
    )
    _, signature_ids, n_similar = np.unique(
        signatures, return_inverse=True, return_counts=True
    )

    by_parent = np.argsort(np.where(nodes == parents, -1, parents), kind="stable")
    prev_sibling = np.empty_like(nodes)
    prev_sibling[by_parent] = np.roll(by_parent, 1)
    has_prev_sibling = (parents[prev_sibling] == parents) & (prev_sibling < nodes)
    follows_advert = has_prev_sibling & forest.has("advert")[prev_sibling]

    subtree = [
        chars,
        safe_divide(chars, n_elements),
        safe_divide(forest.below(forest.link_chars), chars),
        safe_divide(chars, chars[root]),
        safe_divide(prose, prose[root]),
        forest.below(forest.has("paragraph")),
        forest.below(forest.has("control")) > 0,
        forest.below(is_headline) > 0,
        forest.below(is_best_container) > 0,
        n_similar[signature_ids],
        follows_advert,
    ]
    siblings = [
        n_children[parents],
        safe_divide(chars, chars[parents]),
        safe_divide(sum_preceding(node_chars, parents), chars[parents]),
    ]
    position = [
        depth,
        depth - depth[container],
        depth[container]
        - depth[forest.nearest(is_best_container | is_headline_container)],
        safe_divide(sum_preceding(node_chars, root), chars[root]),
        sum_preceding(is_headline, root) + is_headline,
        forest.below(is_headline)[root],
        forest.below(is_landmark)[root] > 0,
        forest.below(is_landmark) > 0,
        forest.above(is_landmark),
        forest.above(is_landmark & (forest.below(is_landmark) == 1)),
        forest.above(is_best_container) > 0,
        forest.above(is_headline_container) > 0,
        safe_divide(container_prose[container], max_prose),
    ]
    markup = [
        is_text,
        forest.has("inline"),
        forest.has("content")[container],
        boilerplate_depth,
        *(
            forest.below(forest.has(name))[root] > 0
            for name in ("menu", "advert", "footer")
        ),
        *(forest.above(forest.has(name)) for name in (*ELEMENT_CATEGORIES, "hidden")),
    ]
    context = [
        feature[ancestor]
        for ancestor in (container, parents[container])
        for feature in subtree
    ]
    return np.stack(
        [*subtree, *siblings, *position, *markup, *context], axis=1, dtype=np.float32
    )
