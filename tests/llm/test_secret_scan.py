"""All keys and passwords here are synthetic test data, most of them randomly generated."""

from __future__ import annotations

import random
import re
import string

import pytest

from asknown.frames import constant_frame
from asknown.llm import queries
from asknown.llm.secret_scan import (
    find_secrets,
    build_bootstrap_samples,
    train_secret_model,
)
from tests.llm.brute_force import EDGE_CASE_ROWS, to_multiset, digest

# Secret kind -> (regex, capture group whose length is checked, minimum length).
RULES = {
    "assign": (
        r"""(?ai:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
ORDINARY_NAMES = """
    internationalization AbstractSingletonProxyFactoryBean getElementsByTagName MAX_RETRY_ATTEMPTS
    /usr/share/doc/python3/examples background-attachment quarterly_report_2023_final
    NullPointerException 4929173820194837 sort_within_partitions responsibilities
    test_empty_tables_v2 com/articles/2021/how-to-bake-bread onBeforeUnloadHandler
""".split()


def find_secrets_by_regex(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    docs = constant_frame(spark, EDGE_CASE_ROWS[:6], "doc_id long, text string")
    return train_secret_model(build_bootstrap_samples(docs))


def test_pattern_matches_use_code_point_offsets(documents, frame):
    rng = random.Random(7)
    parts = [
        "token",
        "API_key",
        "ſecret",
        "=",
        " : ",
        "'",
        "AKIA",
        "ABCD1234",
        "0a1b2c3d4e5f",
        "🙂",
    ]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randrange(200))))
        for doc_id in range(100, 400)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (20, "token: token : abcdefgh"),
        (21, "é passwd=123456 " * 20_000),
    ]
    expected = [(doc_id, find_secrets_by_regex(text)) for doc_id, text in rows]
    assert {span[0] for _, spans in expected for span in spans} == set(RULES)
    untrained_model = train_secret_model(
        frame([(None, True)], "text string, is_random boolean")
    )
    assert to_multiset(find_secrets(documents(rows), untrained_model)) == to_multiset(
        expected
    )


def test_model_distinguishes_unseen_keys_from_unseen_identifiers(documents, model):
    rng = random.Random(8)
    alphanumeric = string.ascii_letters + string.digits
    alphabets = [
        alphanumeric,
        alphanumeric + "+/",
        alphanumeric.lower(),
        string.ascii_uppercase + "234567",
    ] * 100
    keys = [
        "".join(rng.choices(alphabet, k=rng.randrange(20, 45)))
        for alphabet in alphabets
    ]
    docs = documents(
        (doc_id, f"é {word} end")
        for doc_id, word in enumerate([*keys, *ORDINARY_NAMES])
    )
    spans_by_doc = {
        row.doc_id: row.spans
        for row in find_secrets(docs, model).collect()
        if row.spans
    }
    assert max(spans_by_doc) < len(keys) and len(spans_by_doc) > 0.97 * len(keys)
    assert all(
        spans == [("random", 2, 2 + len(keys[doc_id]))]
        for doc_id, spans in spans_by_doc.items()
    )


def test_pattern_match_is_not_reported_again_by_model(documents, model):
    key = "".join(random.Random(9).choices(string.ascii_letters + string.digits, k=30))
    [row] = find_secrets(
        documents([(1, f"secret = '{key}' or {key}==")]), model
    ).collect()
    assert row.spans == [("assign", 0, 40), ("random", 45, 77)]
    assert find_secrets(documents([]), model).collect() == []


def test_query_matches_regex_reference_without_udfs_or_shuffles(
    spark, sample_dir, sample_texts
):
    result_df = queries.secret_spans(spark, sample_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    rows = result_df.collect()
    assert len(rows) == len(sample_texts) and any(row.n_assign for row in rows)
    for row in rows:
        spans = [
            ":".join(map(str, span))
            for span in find_secrets_by_regex(sample_texts[row.doc_id])
        ]
        counts = [sum(span.startswith(kind) for span in spans) for kind in RULES]
        assert list(row[1:5]) == [*counts, digest(",".join(spans))]
        assert set(spans) <= set(row.spans.split(","))
