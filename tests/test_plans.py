"""Test physical plan properties that matter at scale."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from asknown.operators.joins import broadcast_if_small, salted_join, skew_join
from asknown.queries import filings, lookups, membership, prices, research
from tests.comparison import assert_same_rows


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@pytest.mark.parametrize(
    "query",
    [
        lookups.snapshots_strict,
        lookups.full_universe,
        lookups.asof_filing_at_close,
        prices.split_factors,
        filings.period_gate_lookahead,
        membership.universe_coverage,
        research.trailing_signals,
        research.filing_event_returns,
    ],
)
def test_range_lookups_avoid_nested_loop_joins_and_python_udfs(spark, messy_dir, query):
    plan = get_query_plan(query(spark, str(messy_dir)))
    for operator in ("CartesianProduct", "NestedLoop", "EvalPython", "InPandas"):
        assert operator not in plan


def test_snapshots_scan_each_large_table_once_with_column_pruning(spark, messy_dir):
    plan = get_query_plan(lookups.snapshots(spark, str(messy_dir)))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert sum("fetched_at" in schema for schema in schemas) == 1
    assert sum("ddate" in schema for schema in schemas) == 1
    assert not any("footnote" in schema or "dividends" in schema for schema in schemas)
    assert "In(tag" in plan


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(0, 90_000, 1, 12).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])

    totals_df = joined_df.groupBy("key").agg(F.sum(joined_df.id + joined_df["count"]))
    totals_df.collect()

    assert "skew=true" in get_query_plan(totals_df)


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_join_spreads_duplicate_rows_across_partitions_without_aqe(
    spark, configure, hot_key
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)
    skewed_df = spark.range(0, 90_000, 1, 24).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(50_000).selectExpr("id AS key", "-id AS value")

    joined_df = salted_join(skewed_df, lookup_df, ["key"])

    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    partition_sizes_df = (
        joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 9_000


def test_dataframe_is_broadcast_only_within_size_limit(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(100)
    assert "Broadcast" in get_query_plan(df.join(broadcast_if_small(df), "id"))
    assert "Broadcast" not in get_query_plan(
        df.join(broadcast_if_small(df, max_bytes=50), "id")
    )
