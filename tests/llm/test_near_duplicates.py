from __future__ import annotations

import random

import numpy as np
import pytest

from asknown.llm import near_duplicates as module
from asknown.llm import queries
from asknown.llm.near_duplicates import TokenGroup, find_near_duplicates
from tests.llm.brute_force import EDGE_CASE_TEXTS, to_multiset, brute_force_components


def generate_near_duplicates(n_texts: int, seed: int) -> dict[int, str]:
    """Generate texts by applying successive random edits over a small vocabulary.

    This produces many pairs close to any similarity threshold.
    """
    rng = random.Random(seed)
    vocabulary = [f"w{n}" for n in range(150)]
    texts = [rng.choices(vocabulary, k=rng.randrange(1, 120)) for _ in range(12)]
    while len(texts) < n_texts:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(3)] = rng.choices(
                vocabulary, k=rng.randrange(3)
            )
        texts.append(words)
    return dict(zip(rng.sample(range(-500, 500), n_texts), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("width", "percent", "group_size"), [(3, 90, 4), (5, 80, 512), (1, 60, 9)]
)
def test_components_match_brute_force(documents, width, percent, group_size):
    texts = generate_near_duplicates(400, seed=width)
    expected = brute_force_components(texts, width, percent)
    assert 12 < len({row[2] for row in expected}) < 300
    result_df = find_near_duplicates(
        documents(texts.items()), width, percent, group_size
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_handles_edge_case_rows_and_threshold_boundary(documents):
    def make_text(prefix: str, n_words: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(n_words))

    boundary_texts = [
        make_text("a", 12),
        make_text("a", 11),
        make_text("b", 11),
        make_text("b", 10),
    ]
    texts = dict(
        enumerate(
            [
                *boundary_texts,
                "Two words",
                "two\nWORDS",
                "two",
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    expected = brute_force_components(texts, 3, 90)
    assert [row[2] for row in expected[:7]] == [0, 0, 2, 3, 4, 4, 6]
    result_df = find_near_duplicates(
        documents([*texts.items(), (1, texts[1]), (None, texts[0])]), 3, 90
    )
    assert to_multiset(result_df) == to_multiset(
        [*expected, expected[1], (None, 10, None)]
    )


def test_large_near_duplicate_cluster_needs_few_group_comparisons(
    documents, monkeypatch
):
    words = [f"w{n}" for n in range(80)]
    visit_counts = []
    original_open_groups = module._SimilarityJoin._open_groups
    variants = (
        words[: n % 80] + [f"new{n}"] + words[n % 80 + 1 :] for n in range(1500)
    )

    def spy_open_groups(similarity_join, members, sets, visits):
        visit_counts.append(visits.count())
        return original_open_groups(similarity_join, members, sets, visits)

    monkeypatch.setattr(module._SimilarityJoin, "_open_groups", spy_open_groups)
    docs_df = documents(enumerate(map(" ".join, [*variants, words])))
    assert {
        row.component_id for row in find_near_duplicates(docs_df, 3, 90, 16).collect()
    } == {0}
    assert sum(visit_counts) < 200


def test_token_group_returns_only_members_meeting_threshold():
    group = TokenGroup(np.array([1, 2, 3, 4, 3, 4, 5, 6]), np.array([0, 4, 8]))
    assert group.union.tolist() == [1, 2, 3, 4, 5, 6]
    assert group.similar(np.array([3, 4, 5, 6, 7]), 80).tolist() == [1]
    assert group.similar(np.array([1, 2, 5, 6]), 80).tolist() == []
    assert group.similar(np.array([1, 7, 8, 9]), 80).tolist() == []


def test_components_query_matches_brute_force(spark, sample_dir, sample_texts):
    result_df = queries.near_duplicate_components(spark, sample_dir)
    assert to_multiset(result_df) == to_multiset(
        brute_force_components(sample_texts, 3, 90)
    )
