"""Ticker-to-company entity resolution. Tickers are always matched as exact strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from asknown.functions.text import company_name_key
from asknown.operators.calendar import Calendar
from asknown.operators.components import find_component_roots
from asknown.operators.joins import salted_join, skew_join
from asknown.operators.ordered import top_n_per_group, number_rows
from asknown.storage.scratch import materialize


def deduplicate_cik_map(cik_map: DataFrame) -> DataFrame:
    """Return one row per ticker: its first ``cik`` and ``title`` by ``seq``, and ``n_companies``."""
    return (
        cik_map.where("ticker IS NOT NULL")
        .groupBy("ticker")
        .agg(
            expr("min_by(cik, seq) AS cik"),
            expr("min_by(title, seq) AS title"),
            expr("count(DISTINCT cik) AS n_companies"),
        )
    )


def resolve_cik(df: DataFrame, cik_map: DataFrame) -> DataFrame:
    """Add ``cik``, ``title`` and ``n_companies``, which is greater than 1 for a reused ticker."""
    return salted_join(df, deduplicate_cik_map(cik_map), ["ticker"]).fillna(
        {"n_companies": 0}
    )


def build_cik_map(listings: DataFrame) -> DataFrame:
    """Build the undated ticker-to-CIK lookup from company lists, latest download first."""
    with_age = listings.selectExpr("*", "-unix_date(fetched_on) AS age")
    numbered = number_rows(with_age, [], ["age", "doc_id", "position"], "seq")
    return numbered.select("seq", "cik", "ticker", "title")


def ticker_identity_history(listings: DataFrame) -> DataFrame:
    """Build ticker-to-company validity intervals from successive company list snapshots.

    An interval is a run of consecutive snapshots that map a ticker to the same company.
    ``valid_to`` is the next snapshot date (exclusive), or null for a current interval. ``title``
    is the latest title in the interval.
    """
    snapshots = materialize(
        listings.where("ticker IS NOT NULL")
        .groupBy("ticker", "fetched_on")
        .agg(expr("min(struct(doc_id, position, cik, title)) AS first"))
        .select("ticker", "fetched_on", "first.cik", "first.title")
    )
    snapshot_calendar = Calendar.of(snapshots, "fetched_on")
    run_id_expr = (
        "day_no - row_number() OVER (PARTITION BY ticker, cik ORDER BY day_no) AS run"
    )
    return (
        snapshot_calendar.annotate(snapshots, "day_no", "next_date", on="fetched_on")
        .selectExpr("*", run_id_expr)
        .groupBy("ticker", "cik", "run")
        .agg(
            expr("min(fetched_on) AS valid_from"),
            expr("max_by(next_date, day_no) AS valid_to"),
            expr("max_by(title, day_no) AS title"),
        )
        .select("ticker", "valid_from", "valid_to", "cik", "title")
    )


def identity_groups(cik_map: DataFrame) -> DataFrame:
    """Assign each ticker to its connected component in the ticker-company graph.

    ``group_cik`` is the group's minimum CIK. A group with several companies is ``ambiguous``: the
    undated map may resolve its tickers to the wrong company's filings.
    """
    edges = materialize(
        cik_map.where("ticker IS NOT NULL").select("ticker", "cik").distinct()
    )
    # Link each of a ticker's companies to its minimum CIK to avoid generating all pairs.
    min_ciks = edges.groupBy("ticker").agg(expr("min(cik) AS anchor"))
    roots = find_component_roots(
        skew_join(edges, min_ciks, ["ticker"]).selectExpr("cik a", "anchor b")
    )

    tickers = min_ciks.selectExpr("anchor AS node", "ticker")
    companies = edges.selectExpr("cik AS node", "string(NULL) AS ticker").distinct()
    members = skew_join(tickers.unionByName(companies), roots, ["node"]).selectExpr(
        "ticker", "nvl(root, node) AS group_cik"
    )
    group_sizes = members.groupBy("group_cik").agg(
        expr("count_if(ticker IS NULL) AS n_companies"),
        expr("count(ticker) AS n_tickers"),
    )
    return skew_join(
        members.where("ticker IS NOT NULL"), group_sizes, ["group_cik"]
    ).selectExpr(
        "ticker",
        "group_cik",
        "n_companies",
        "n_tickers",
        "n_companies > 1 AS ambiguous",
    )


def match_unmapped_members(
    changes: DataFrame, cik_map: DataFrame, submissions: DataFrame
) -> DataFrame:
    """Match index members missing from the CIK map to companies by their names in the change log.

    ``n_candidates`` counts the companies that ever filed under one of the ticker's names, and
    ``cik`` is set when there is exactly one.
    """
    added_tickers = changes.selectExpr("ticker_added AS ticker").dropna().distinct()
    unmapped = added_tickers.join(
        cik_map.select("ticker").distinct(), "ticker", "left_anti"
    )
    unpivot_expr = "stack(2, ticker_added, name_added, ticker_removed, name_removed) AS (ticker, name)"
    names = skew_join(
        _name_keys(changes.selectExpr(unpivot_expr)), unmapped, ["ticker"], "left_semi"
    )
    filers = materialize(_name_keys(submissions.select("cik", "name")))
    filer_counts = filers.groupBy("name").agg(
        expr("count(*) AS n"), expr("min(cik) AS cik")
    )
    matches = materialize(skew_join(names, filer_counts, ["name"], "inner"))

    # Avoid a many-to-many join explosion on names shared by many tickers and companies. For a
    # ticker's most common name, only count the filers; enumerate them only for its other names.
    top_matches = top_n_per_group(matches, ["ticker"], ["n", "name"])
    other_names = skew_join(
        matches.select("ticker", "name"),
        top_matches.selectExpr("ticker", "name main"),
        ["ticker"],
    ).where("name != main")
    other_candidates = skew_join(filers, other_names, ["name"], "inner").selectExpr(
        "ticker", "cik", "main AS name"
    )
    extra_candidates = skew_join(other_candidates, filers, ["name", "cik"], "left_anti")
    extra_counts = extra_candidates.groupBy("ticker").agg(
        expr("count(DISTINCT cik) AS n_further")
    )
    return (
        unmapped.join(top_matches, "ticker", "left")
        .join(extra_counts, "ticker", "left")
        .selectExpr("ticker", "nvl(n, 0) + nvl(n_further, 0) AS n_candidates", "cik")
        .withColumn("cik", expr("if(n_candidates = 1, cik, NULL)"))
    )


def _name_keys(df: DataFrame) -> DataFrame:
    return df.withColumn("name", company_name_key("name")).dropna().distinct()
