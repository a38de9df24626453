"""Spark ML models trained on lookahead-free features and evaluated only on later dates.

``universe`` is a table of strict snapshots and ``signals`` is the output of ``trailing_signals``
for the same dates. Standardization and imputation are fitted on the training set only.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, lit, ln

from asknown.functions.numbers import clamp, finite_or_null
from asknown.research.metrics import area_under_roc, mean_rank_correlation
from asknown.storage.scratch import materialize

log = logging.getLogger(__name__)

# Each feature's SQL expression and clipping bounds, which keep bad data from dominating a fit.
FEATURES = {
    "log_momentum": ("ln(momentum)", -1.5, 1.5),
    "daily_volatility": ("volatility", 0.0, 0.08),
    "log_liquidity": ("ln(avg_traded_value)", 5.0, 28.0),
    "log_size": ("ln(market_cap)", 10.0, 32.0),
    "earnings_yield": ("try_divide(1, pe_ratio)", -0.3, 0.3),
    "book_to_price": ("try_divide(1, pb_ratio)", -1.0, 4.0),
    "return_on_assets": ("try_divide(net_income_ttm, total_assets)", -0.5, 0.5),
    "leverage": ("try_divide(total_liabilities, total_assets)", 0.0, 2.0),
}

GROWTH_RANGE = (0.5, 1.5)
EXIT_HORIZON_DAYS = 365

_EXAMPLE_KEY = ["as_of_date", "ticker"]


@dataclass(frozen=True)
class Forecast:
    """Test set predictions and their evaluation ``score``, which is None if undefined."""

    predictions: DataFrame
    score: float | None


def forecast_returns(
    returns: DataFrame, universe: DataFrame, signals: DataFrame, split: date
) -> Forecast:
    """Predict next-period gross returns with ridge regression.

    Trains on periods ending on or before ``split`` and predicts those starting on or after it.
    The score is the mean per-date rank correlation.
    """
    labelled = returns.withColumn("actual", clamp("growth", *GROWTH_RANGE))
    examples = _with_features(labelled, universe, signals)
    train = examples.where(col("next_date") <= split)
    test = examples.where(col("as_of_date") >= split)
    ridge = LinearRegression(labelCol="actual", regParam=0.001, solver="normal")
    growth_sql = _fit_model_as_sql(ridge, train, link="{}", untrained=1.0)
    predictions = test.select(
        *_EXAMPLE_KEY, "actual", clamp(growth_sql, *GROWTH_RANGE).alias("predicted")
    )
    score = mean_rank_correlation(predictions, "predicted", "actual")
    log.info(
        "mean rank correlation of the return forecast on the test dates: %s", score
    )
    return Forecast(predictions, score)


def forecast_exits(
    members: DataFrame,
    universe: DataFrame,
    signals: DataFrame,
    train_through: date,
    test_through: date,
) -> Forecast:
    """Predict index exits within a year with logistic regression, scored by ROC AUC.

    ``members`` is the output of ``constituents_on``. The test period starts a year after
    ``train_through``, once every training label is known.
    """
    exited_sql = f"(datediff(exit_date, as_of_date) <= {EXIT_HORIZON_DAYS}) IS TRUE"
    labelled = members.selectExpr(
        *_EXAMPLE_KEY, f"{exited_sql} AS exited", f"double({exited_sql}) AS label"
    )
    examples = _with_features(labelled, universe, signals)
    test_from = train_through + timedelta(days=EXIT_HORIZON_DAYS)
    train = examples.where(col("as_of_date") <= train_through)
    test = examples.where(col("as_of_date").between(test_from, test_through))
    logistic = LogisticRegression(labelCol="label", regParam=0.03)
    risk_sql = _fit_model_as_sql(
        logistic, train, link="1 / (1 + exp(-({})))", untrained=0.5
    )
    predictions = test.selectExpr(*_EXAMPLE_KEY, "exited", f"{risk_sql} AS risk")
    score = area_under_roc(predictions, "risk", "exited")
    log.info("area under the ROC curve of the exit risk on the test dates: %s", score)
    return Forecast(predictions, score)


def cluster_peers(universe: DataFrame, n_clusters: int = 8, seed: int = 1) -> DataFrame:
    """Run k-means on one date's listed companies by standardized size, profitability and leverage."""
    eligible = universe.where(
        "NOT is_delisted AND market_cap > 0 AND total_assets > 0"
        " AND net_income_ttm IS NOT NULL AND total_liabilities IS NOT NULL"
    )
    features = eligible.select(
        "ticker",
        ln("market_cap").alias("log_size"),
        *(
            clamp(*FEATURES[name]).alias(name)
            for name in ("return_on_assets", "leverage")
        ),
    )
    # K-means samples its initial centroids, so make the row order deterministic first.
    companies = materialize(
        features.repartition("ticker").sortWithinPartitions("ticker")
    )
    feature_cols = companies.columns[1:]
    z_scores = _build_z_score_sql(_compute_moments(companies, feature_cols))
    if not z_scores:
        return companies.withColumn("cluster", lit(0))
    assembled = companies.withColumn("features", _assemble_vector(z_scores))
    k_means = KMeans(k=n_clusters, seed=seed, tol=0.01, predictionCol="cluster")
    return k_means.fit(assembled).transform(assembled).drop("features")


def _fit_model_as_sql(
    estimator: LinearRegression | LogisticRegression,
    train: DataFrame,
    link: str,
    untrained: float,
) -> str:
    """Fit a linear model and return it as SQL; the ``link`` template wraps the linear predictor.

    Falls back to the mean label if the label or all features are constant, or to ``untrained``
    if the training set is empty.
    """
    moments = _compute_moments(train, [*FEATURES, estimator.getLabelCol()])
    label_stats = moments.pop(estimator.getLabelCol())
    z_scores = _build_z_score_sql(moments)
    if not (label_stats.spread and z_scores):
        return _to_rounded_literal(
            untrained if label_stats.mean is None else label_stats.mean
        )
    model = estimator.fit(train.withColumn("features", _assemble_vector(z_scores)))
    weights = model.coefficients.toArray()
    terms = (
        f"{_to_rounded_literal(weight)} * {z_score}"
        for weight, z_score in zip(weights, z_scores)
    )
    return link.format(" + ".join([_to_rounded_literal(model.intercept), *terms]))


def _compute_moments(rows: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    """Compute each column's ``mean`` and standard deviation (``spread``, 0 if constant)."""
    moment_exprs = (
        f"struct(avg({x}) mean, if(max({x}) > min({x}), stddev_pop({x}), 0) spread) AS {x}"
        for x in columns
    )
    return rows.selectExpr(*moment_exprs).first().asDict()


def _build_z_score_sql(moments: Mapping[str, Row]) -> list[str]:
    """Build SQL that standardizes each non-constant column, imputing nulls with the mean."""
    return [
        f"nvl(({name} - {_to_rounded_literal(mean)}) / {_to_rounded_literal(stddev)}, 0)"
        for name, (mean, stddev) in moments.items()
        if stddev
    ]


def _to_rounded_literal(value: float) -> str:
    """Format a fitted value to seven significant digits; the rest vary with task completion order."""
    return f"({value:.6e})"


def _assemble_vector(feature_exprs: Sequence[str]) -> Column:
    return array_to_vector(expr(f"array({', '.join(feature_exprs)})"))


def _with_features(
    examples: DataFrame, universe: DataFrame, signals: DataFrame
) -> DataFrame:
    """Add the feature columns, treating non-finite values as missing rather than as outliers.

    Single precision is sufficient and drops the low-order bits that depend on summation order.
    """
    joined = examples.join(universe, _EXAMPLE_KEY, "left").join(
        signals, _EXAMPLE_KEY, "left"
    )
    raw_features = (
        finite_or_null(sql).alias(name) for name, (sql, *_) in FEATURES.items()
    )
    clipped = {
        name: clamp(name, *bounds).cast("float")
        for name, (_, *bounds) in FEATURES.items()
    }
    return materialize(
        joined.select(*examples.columns, *raw_features).withColumns(clipped)
    )
