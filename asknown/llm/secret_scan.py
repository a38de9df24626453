"""Detect credentials in text using only built-in Spark functions.

Three regexes match known secret formats. Any other long run of key characters is scored by two
character-level Markov chains, one for random strings and one for ordinary identifiers, and is
flagged if it is much more likely under the first. Rows are scanned independently, with no shuffle.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    col,
    concat,
    explode,
    instr,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from asknown.llm.corpus import sample_excerpts, select_texts

# Regexes by kind, in tie-breaking order. The last one only generates candidates for the model.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)"
    ),
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
    "random": "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}=*",
}
MIN_ASSIGNED_CHARS = 6

# In nats: a secret must be at least ~20,000 times more likely to be random than an identifier.
MIN_LOG_RATIO = 10.0

# Each of these characters is a Markov state. State 0 covers the start and all other characters.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
_N_STATES = len(ALPHABET) + 1
_SMOOTHING = 0.5

# Words that are common in code identifiers, config keys and paths.
NAME_WORDS = """
    account add admin api application array async attribute auth backup base buffer build button
    cache callback change check class client column com command component config connection content
    context controller count create current customer data database date debug default delete
    directory display document download element enable error event exception execute export factory
    field file filter find first format frame function get group handler header home http id image
    index info input instance item java json key label last layout length library line list load
    local log main manager map max message method min model module name network new node number
    object offset option order org output package page parse path player point policy process
    product property public query queue read record remove request resource response result row run
    schema search select server service session set share size source src start state status stream
    string system table target task test text thread time timeout to type update url user utils
    valid value version view window with worker write xml zone
""".split()


@dataclass(frozen=True)
class SecretModel:
    """The log-likelihood ratio (random vs. ordinary) of each state transition."""

    log_ratios: tuple[float, ...]

    def log_ratio(self, text: Column) -> Column:
        """Sum the log-likelihood ratios of the transitions in ``text``, which must not be empty."""
        # A numpy array becomes a single literal, whereas a list would become thousands.
        table = lit(np.round(self.log_ratios, 3))
        return aggregate(_steps(text), lit(0.0), lambda acc, index: acc + table[index])


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Fit both Markov chains on the ``text`` and ``is_random`` columns, skipping rows with nulls.

    With no samples the chains are identical, so the model flags nothing.
    """
    labelled = samples.dropna(subset=["text", "is_random"]).where("text != ''")
    transitions = labelled.select(
        col("is_random").cast("boolean"), explode(_steps(col("text"))).alias("step")
    )
    counts, totals = Counter(), Counter()
    for is_random, transition, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random, transition] = count
        totals[is_random, transition // _N_STATES] += count

    def probability(is_random: bool, transition: int) -> float:
        total = totals[is_random, transition // _N_STATES] + _SMOOTHING * _N_STATES
        return (counts[is_random, transition] + _SMOOTHING) / total

    ratios = (probability(True, i) / probability(False, i) for i in range(_N_STATES**2))
    return SecretModel(tuple(map(math.log, ratios)))


def build_bootstrap_samples(
    docs: DataFrame, n_generated: int = 20_000, sample_rows: int = 500
) -> DataFrame:
    """Build labelled training samples for an unlabelled corpus.

    Positives are ``n_generated`` digests in common key encodings, and negatives are the same number
    of identifiers in common naming styles. Words from up to ``sample_rows`` excerpts of ``docs``
    are added as negatives, to avoid false positives on long words in the corpus's languages.
    """
    seeds = docs.sparkSession.range(n_generated)
    keys = seeds.selectExpr(
        "id", "sha2(string(id), 256) AS hex", "rtrim('=', base64(unhex(hex))) AS mixed"
    ).selectExpr(
        """elt(int(id % 6) + 1,
            hex,
            mixed,
            translate(mixed, '+/', '-_'),
            translate(mixed, '+/', ''),
            upper(translate(mixed, '+/', '')),
            lower(translate(mixed, '+/', ''))) AS text""",
        "true AS is_random",
    )
    vocabulary = split(lit(" ".join(NAME_WORDS)), " ")
    name_parts = (
        vocabulary[pmod(F.hash("id", lit(i)), len(NAME_WORDS))] for i in range(4)
    )
    identifiers = seeds.select("id", array(*name_parts).alias("words")).selectExpr(
        """elt(int(id % 8) + 1,
            array_join(words, '_'),
            array_join(words, '-'),
            upper(array_join(words, '_')),
            replace(initcap(array_join(words, ' ')), ' '),
            words[0] || initcap(words[1]) || initcap(words[2]) || id % 33,
            '/' || array_join(words, '/') || '/' || id,
            words[0] || '_' || date_add(DATE '1990-01-01', int(id % 15000)) || '_' || words[1],
            string(pmod(xxhash64(id), 10000000000000000))) AS text""",
        "false AS is_random",
    )
    corpus_words = (
        sample_excerpts(docs, sample_rows, max_chars=2000)
        .selectExpr(
            r"explode(regexp_extract_all(text, r'\b[A-Za-z]{2,}\b', 0)) AS text"
        )
        .selectExpr(
            "if(pmod(hash(text), 10) = 0, upper(text), text) AS text",
            "false AS is_random",
        )
    )
    return keys.union(identifiers).union(corpus_words)


def find_secrets(
    docs: DataFrame, model: SecretModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, with ``kind``, ``start`` and ``end``.

    Positions are zero-based code point offsets with an exclusive end. Matches of one kind are
    leftmost and non-overlapping, but different kinds may overlap. Spans are sorted by start, then
    by kind. A ``random`` span that is a suffix of another span is dropped as a duplicate.

    Null or empty text has no spans. Duplicate rows and null ids are scanned like any other row.
    """
    matches = select_texts(docs).select(
        "*",
        *(
            regexp_extract_all("text", lit(pattern), 0).alias(kind)
            for kind, pattern in PATTERNS.items()
        ),
    )
    predicates = {
        "assign": lambda match: (
            length(regexp_extract(match, PATTERNS["assign"], 2)) >= MIN_ASSIGNED_CHARS
        ),
        "random": lambda match: model.log_ratio(rtrim(match, lit("=")))
        >= min_log_ratio,
    }
    spans = (
        _match_spans(kind, predicates.get(kind, Column.isNotNull)) for kind in PATTERNS
    )
    spans_by_end = matches.select("doc_id", sort_array(concat(*spans)).alias("by_end"))
    dedup_filter = (
        "(span, i) -> span.kind != 'random' OR NOT get(by_end, i - 1).end <=> span.end"
    )
    sort_key = "span -> struct(span.start, span.rank, span.kind, span.end)"
    by_start = f"sort_array(transform(filter(by_end, {dedup_filter}), {sort_key}))"
    return spans_by_end.selectExpr(
        "doc_id",
        f"transform({by_start}, span -> struct(span.kind, span.start, span.end)) AS spans",
    )


def _match_spans(kind: str, predicate: Callable[[Column], Column]) -> Column:
    """Return the spans of the matches in column ``kind`` that satisfy ``predicate``.

    Spark does not return match offsets, so they are derived from the cumulative lengths of the
    alternating gaps and matches.
    """
    matches = col(kind)
    gaps = F.slice(split("text", PATTERNS[kind]), 1, size(matches))
    end_deltas = zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))

    def build_span(match: Column, end: Column) -> Column:
        fields = {
            "end": end,
            "start": end - length(match),
            "rank": lit(list(PATTERNS).index(kind)),
            "kind": lit(kind),
        }
        return when(
            predicate(match), struct(*(fields[name].alias(name) for name in fields))
        )

    spans = array_compact(zip_with(matches, _prefix_sums(end_deltas), build_span))
    return when(size(matches) > 0, spans).otherwise(array())


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan, as repeated appends would be quadratic."""

    def add_shifted(sums: Column, shift: Column) -> Column:
        shifted = concat(
            array_repeat(lit(0), shift), F.slice(sums, 1, size(sums) - shift)
        )
        next_sums = zip_with(sums, shifted, lambda x, y: x + y)
        return when(shift < size(sums), next_sums).otherwise(sums)

    return aggregate(lit([1 << power for power in range(31)]), values, add_shifted)


def _steps(text: Column) -> Column:
    """Return each byte's transition index, ``previous_state * _N_STATES + state``."""

    def get_transitions(padded: Column) -> Column:
        def get_state(pos: Column) -> Column:
            return instr(lit(ALPHABET), substring(padded, pos, 1).cast("string"))

        positions = sequence(lit(2), length(padded))
        return transform(
            positions, lambda pos: get_state(pos - 1) * _N_STATES + get_state(pos)
        )

    # Indexing is O(1) for binary, unlike strings. The one-element array evaluates the cast once.
    return transform(array(concat(lit(" "), text).cast("binary")), get_transitions)[0]
