"""Tests for portfolio weights, metrics and models on synthetic market data with a known signal."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, lit

from asknown.queries import research
from asknown.research import metrics, models, portfolios
from tests.comparison import assert_same_rows
from tests.examples import collect_sorted

KEY_COLUMNS = ["as_of_date", "ticker"]
SIGNAL_COLUMNS = ["momentum", "volatility", "avg_traded_value"]
FUNDAMENTAL_COLUMNS = [
    "market_cap",
    "pb_ratio",
    "net_income_ttm",
    "total_assets",
    "total_liabilities",
]
AS_OF_DATES = [date(year, month, 1) for year in (2021, 2022, 2023) for month in (1, 7)]
TRAIN_TEST_SPLIT_DATE = date(2022, 1, 1)


@pytest.fixture(scope="module")
def market(spark):
    """Generate market data where high earnings yields predict higher returns and fewer index exits."""
    rng = np.random.default_rng(9)
    pdf = pd.DataFrame(
        [(as_of, f"T{n}") for as_of in AS_OF_DATES for n in range(200)],
        columns=KEY_COLUMNS,
    )
    earnings_yield = rng.normal(0.05, 0.05, len(pdf))
    pdf[SIGNAL_COLUMNS + FUNDAMENTAL_COLUMNS] = rng.lognormal(size=(len(pdf), 8))
    pdf["pe_ratio"] = np.where(rng.random(len(pdf)) < 0.1, np.nan, 1 / earnings_yield)
    pdf["growth"] = 1 + earnings_yield + rng.normal(0, 0.05, len(pdf))
    pdf["leaves"] = earnings_yield + rng.normal(0, 0.03, len(pdf)) < 0.02
    pdf["next_date"] = [as_of + timedelta(150) for as_of in pdf.as_of_date]
    pdf.loc[::50, ["momentum", "market_cap", "growth"]] = [np.inf, -1.0, 40.0]
    return spark.createDataFrame(pdf).withColumn("is_delisted", lit(False))


def build_feature_tables(market_df):
    universe_df = market_df.select(
        *KEY_COLUMNS, *FUNDAMENTAL_COLUMNS, "pe_ratio"
    ).where("ticker != 'T1'")
    return universe_df, market_df.select(*KEY_COLUMNS, *SIGNAL_COLUMNS).where(
        "ticker != 'T2'"
    )


def forecast_returns(market_df, split=TRAIN_TEST_SPLIT_DATE):
    returns_df = market_df.select(*KEY_COLUMNS, "next_date", "growth")
    return models.forecast_returns(returns_df, *build_feature_tables(market_df), split)


def forecast_exits(market_df, leaves="leaves"):
    members_df = market_df.selectExpr(
        *KEY_COLUMNS, f"if({leaves}, next_date, NULL) AS exit_date"
    )
    return models.forecast_exits(
        members_df, *build_feature_tables(market_df), AS_OF_DATES[1], AS_OF_DATES[-1]
    )


def test_return_forecast_ranks_holdout_data_without_lookahead(market):
    forecast = forecast_returns(market)
    predictions_pdf = forecast.predictions.toPandas()
    assert (
        len(predictions_pdf) == 800
        and predictions_pdf.predicted.between(0.5, 1.5).all()
    )
    assert forecast.score > 0.4

    future_overrides = {
        "growth": expr(f"if(as_of_date >= '{TRAIN_TEST_SPLIT_DATE}', 1D, growth)"),
        "pe_ratio": expr(f"if(as_of_date > '{TRAIN_TEST_SPLIT_DATE}', 1D, pe_ratio)"),
    }
    rerun_df = forecast_returns(
        market.withColumns(future_overrides).repartition(3)
    ).predictions
    is_split_date = col("as_of_date") == TRAIN_TEST_SPLIT_DATE
    assert_same_rows(
        *(
            df.where(is_split_date).drop("actual")
            for df in (rerun_df, forecast.predictions)
        )
    )


def test_exit_forecast_classifies_holdout_members(market):
    forecast = forecast_exits(market)
    predictions_pdf = forecast.predictions.toPandas()
    assert sorted(set(predictions_pdf.as_of_date)) == AS_OF_DATES[3:]
    assert len(predictions_pdf) == 600 and predictions_pdf.risk.between(0, 1).all()
    assert forecast.score > 0.75


def test_models_predict_constant_for_empty_or_single_class_training_data(market):
    untrained = forecast_returns(market, split=AS_OF_DATES[0])
    assert (
        set(collect_sorted(untrained.predictions, "predicted")),
        untrained.score,
    ) == ({1.0}, None)
    no_exits = forecast_exits(market, leaves="false")
    assert (set(collect_sorted(no_exits.predictions, "risk")), no_exits.score) == (
        {0.0},
        None,
    )


def test_peer_clusters_have_low_variance_and_handle_identical_companies(market):
    companies_df = market.where(col("as_of_date") == TRAIN_TEST_SPLIT_DATE)
    clusters_pdf = models.cluster_peers(companies_df).toPandas()
    features = clusters_pdf[["log_size", "return_on_assets", "leverage"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(clusters_pdf.cluster).transform("mean")
    assert set(clusters_pdf.cluster) == set(range(8))
    assert np.square(residuals.to_numpy()).mean() < 0.45

    identical_df = companies_df.withColumns(
        {name: lit(0.1) for name in FUNDAMENTAL_COLUMNS}
    )
    assert set(collect_sorted(models.cluster_peers(identical_df), "cluster")) == {0}


def test_models_meet_score_thresholds_on_largest_sample(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    returns_df = research.return_forecast(spark, data_dir)
    assert metrics.mean_rank_correlation(returns_df, "predicted", "actual") >= 0.05
    assert (
        metrics.area_under_roc(
            research.index_exit_risk(spark, data_dir), "risk", "exited"
        )
        >= 0.6
    )


def test_rank_metrics_match_brute_force_with_ties(spark):
    rng = np.random.default_rng(10)
    pdf = pd.DataFrame(
        {"as_of_date": rng.choice(AS_OF_DATES, 300), "x": rng.integers(0, 9, 300)}
    )
    pdf["y"] = pdf.x + rng.integers(0, 9, 300)
    pdf["hit"] = pdf.y > 8
    df = spark.createDataFrame(pdf)

    daily_correlations = [
        group.x.rank().corr(group.y.rank()) for _, group in pdf.groupby("as_of_date")
    ]
    pairwise_signs = np.sign(
        np.subtract.outer(pdf.x[pdf.hit].to_numpy(), pdf.x[~pdf.hit].to_numpy())
    )
    assert metrics.mean_rank_correlation(df, "x", "y") == pytest.approx(
        np.mean(daily_correlations)
    )
    assert metrics.area_under_roc(df, "x", "hit") == pytest.approx(
        (pairwise_signs.mean() + 1) / 2
    )


def test_capped_weights_match_iterative_redistribution(market):
    companies_df = market.where(col("as_of_date") == TRAIN_TEST_SPLIT_DATE)
    skewed_df = companies_df.withColumn(
        "market_cap", ceil(F.pow("market_cap", 3)).cast("double")
    )
    pdf = portfolios.compute_capped_index_weights(skewed_df).toPandas()

    weights = (pdf.market_cap / pdf.market_cap.sum()).to_numpy()
    max_weight = 3 / len(pdf)
    while (excess := np.maximum(weights - max_weight, 0).sum()) > 0:
        uncapped = np.where(weights < max_weight, weights, 0)
        weights = np.minimum(weights, max_weight) + excess * uncapped / uncapped.sum()

    assert pdf.weight.to_numpy() == pytest.approx(weights)
