"""Tests for the models against held-out rows, synthetic ground truth and brute-force results."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from candlemill.errors import ConvergenceError
from candlemill.models.anomalies import score_bars
from candlemill.models.direction import predict_direction
from candlemill.models.factors import factor_loadings
from candlemill.models.least_risk import min_variance_weights
from candlemill.models.peer_groups import cluster_profiles, risk_profiles
from candlemill.models.regimes import (
    RegimeModel,
    fit_regimes,
    label_regimes,
    build_return_sequences,
)
from candlemill.models.sectors import classify_sectors
from candlemill.models.volatility import forecast_volatility
from candlemill.operators.indicators import to_silver
from candlemill.operators.vectors import build_return_vectors
from candlemill.queries import exposure, learning
from candlemill.queries.dataset import Dataset
from candlemill.queries.index import expected_sql
from candlemill.schemas import BARS, SECTOR_MAP
from candlemill.sources.scratch import materialize
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import make_bar, day, make_df, make_price_series


@pytest.fixture(params=["awkward_market", "medium_market"])
def market(request):
    return request.getfixturevalue(request.param)


def query_scored_rows(market, columns, condition="true"):
    return run_sql(
        f"""SELECT ticker, date, {columns} FROM ({expected_sql("usable_silver")})
        WINDOW days AS (PARTITION BY ticker ORDER BY date)
        QUALIFY year(date) = 2024 AND {condition}""",
        market,
    )


def test_direction_is_predicted_better_than_chance(spark, market):
    result = learning.direction_classifier(spark, market).toArrow()
    expected = query_scored_rows(market, "lead(close) OVER days > close AS went_up")
    assert_same_rows(result.drop_columns("prob_up"), expected)
    assert result.to_pandas().prob_up.between(0, 1).all()
    labelled = result.drop_null().to_pandas()
    n_positive = labelled.went_up.sum()
    n_negative = (~labelled.went_up).sum()
    roc_auc = (
        labelled.prob_up.rank()[labelled.went_up].mean() - (n_positive + 1) / 2
    ) / n_negative
    assert roc_auc > 0.55


def test_volatility_forecast_beats_persistence_baseline(spark, medium_market):
    result = learning.volatility_forecast(spark, medium_market).toArrow()
    columns = "volatility_30d, lead(volatility_30d, 30) OVER days AS actual"
    expected = query_scored_rows(medium_market, columns, "volatility_30d IS NOT NULL")
    assert_same_rows(result.drop_columns("forecast"), expected)
    forecasts = result.to_pandas()
    assert (forecasts.forecast >= 0).all()
    without_bad_prices = forecasts[
        (forecasts.actual < 1.5) & (forecasts.volatility_30d < 1.5)
    ]
    for subset in (forecasts, without_bad_prices):
        mae = (
            subset[["forecast", "volatility_30d"]]
            .sub(subset.actual, axis=0)
            .abs()
            .mean()
        )
        assert mae.forecast < 0.9 * mae.volatility_30d


@pytest.mark.parametrize(
    ("predict", "prediction"),
    [(predict_direction, "prob_up"), (forecast_volatility, "forecast")],
)
class TestPredictions:
    def test_no_lookahead_bias(self, spark, awkward_market, predict, prediction):
        bars = Dataset(spark, awkward_market).usable_bars()
        is_future = col("date") > lit(day(2))
        perturbed_bars = bars.withColumn(
            "close", when(is_future, F.day("date")).otherwise(col("close"))
        )
        results = [
            predict(to_silver(df), day(0)).where(~is_future)
            for df in (bars, perturbed_bars)
        ]
        columns = ["ticker", "date", prediction]
        original, perturbed = (df.select(columns).toArrow() for df in results)
        assert original.drop_null().num_rows == original.num_rows > 0
        assert_same_rows(perturbed, original)

    @pytest.mark.parametrize(
        "score_from", [day(0), day(40)], ids=["no_history", "one_outcome"]
    )
    def test_handles_empty_or_constant_training_data(
        self, spark, predict, prediction, score_from
    ):
        rows = predict(
            to_silver(make_price_series(spark, A=[5] * 50)), score_from
        ).collect()
        assert rows and all(0 <= row[prediction] <= 0.5 for row in rows)


def test_sectors_are_predicted_from_prices(spark, medium_market):
    result = learning.sector_classifier(spark, medium_market).toArrow()
    eligible_tickers_sql = f"""SELECT ticker, any_value(sector_map.sector) AS map_sector
        FROM ({expected_sql("usable_bars")}) LEFT JOIN sector_map USING (ticker)
        GROUP BY ticker HAVING count(*) > 200"""
    assert_same_rows(
        result.drop_columns("predicted_sector"),
        run_sql(eligible_tickers_sql, medium_market),
    )
    assert result["predicted_sector"].null_count == 0
    labelled = result.drop_null().to_pandas()
    assert (labelled.map_sector == labelled.predicted_sector).mean() > 0.85


def test_sector_prediction_excludes_own_label(spark):
    non_overlapping_rows = [
        make_bar("APART", day(100 + n), 1 + n % 2) for n in range(4)
    ]
    bars = make_price_series(spark, A=[1, 2, 1, 3], FLAT=[1] * 4).unionByName(
        make_df(spark, BARS, non_overlapping_rows)
    )

    def predict_sectors(**labels):
        sector_map = spark.createDataFrame(list(labels.items()), SECTOR_MAP)
        return dict(classify_sectors(bars, sector_map, 4).drop("map_sector").collect())

    assert predict_sectors(A="Ores") == {"A": None, "FLAT": "Ores", "APART": "Ores"}
    assert predict_sectors(A="Ores", FLAT="Fuels").items() > {
        ("A", "Fuels"),
        ("FLAT", "Ores"),
    }


def test_risk_profile_clusters_are_compact_and_converged(spark, market):
    result = learning.risk_profile_clusters(spark, market).toArrow()
    profiles_sql = f"""SELECT ticker, 252 * avg(log_return) AS annual_return,
            ln(sqrt(252) * stddev_samp(log_return)) AS log_volatility,
            ln(avg(bars.close * bars.volume) FILTER (bars.volume > 0)) AS log_turnover
        FROM ({expected_sql("usable_bars")}) AS bars
        LEFT JOIN ({expected_sql("daily_returns")}) USING (ticker, date)
        GROUP BY ticker
        HAVING count(log_return) >= 200 AND count(DISTINCT log_return) > 1
           AND max(bars.volume) > 0"""
    assert_same_rows(result.drop_columns("cluster"), run_sql(profiles_sql, market))
    points = result.to_pandas().set_index("cluster").drop(columns="ticker")
    points = (points - points.mean()) / points.std()
    centroids = points.groupby("cluster").mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == points.index).mean() >= 0.95
    assert (
        squared_distances[range(len(points)), points.index].sum()
        < 0.5 * (points**2).sum().sum()
    )


def test_clustering_handles_fewer_tickers_than_clusters(spark):
    profiles = risk_profiles(make_price_series(spark, A=[1, 2, 1]), min_returns=2)
    assert cluster_profiles(profiles).select("ticker", "cluster").collect() == [
        ("A", 0)
    ]


def test_factor_loadings_match_numpy_svd(spark, market):
    entries = run_sql(expected_sql("unit_returns"), market).to_pandas()
    matrix = entries.pivot(index="ticker", columns="date", values="value").fillna(0)
    left_vectors, singular_values, _ = np.linalg.svd(matrix, full_matrices=False)
    expected = (left_vectors * singular_values)[:, :3]
    result = (
        learning.return_factors(spark, market)
        .toPandas()
        .set_index("ticker")
        .sort_index()
    )
    assert list(result.index) == list(matrix.index)
    signs = np.sign((result.to_numpy() * expected).sum(axis=0))
    np.testing.assert_allclose(result * signs, expected, atol=1e-8)


def test_loadings_beyond_matrix_rank_are_zero(spark):
    vectors = build_return_vectors(
        make_price_series(spark, A=[10, 11, 10], B=[20, 22, 20]), min_returns=2
    )
    loadings = factor_loadings(vectors).drop("ticker").collect()
    assert loadings == [(pytest.approx(loadings[0][0]), 0, 0)] * 2
    assert abs(loadings[0][0]) == pytest.approx(1)


def reference_garch(returns, alpha, beta):
    variance = long_run_variance = sum(r * r for r in returns) / len(returns)
    log_likelihood = 0.0
    for r in returns:
        log_likelihood -= (math.log(variance) + r * r / variance) / 2
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * r * r + beta * variance
        )
    return log_likelihood, math.sqrt(252 * variance)


@pytest.mark.parametrize("name", ["awkward_market", "small_market"])
def test_garch_fits_match_reference_and_are_no_worse_than_grid_search(
    spark, request, name
):
    data_dir = request.getfixturevalue(name)
    daily_returns = (
        run_sql(expected_sql("daily_returns"), data_dir).to_pandas().sort_values("date")
    )
    returns_by_ticker = daily_returns.groupby("ticker").log_return.agg(list)
    eligible = returns_by_ticker[
        returns_by_ticker.map(lambda returns: len(returns) >= 200 and any(returns))
    ]
    fits = learning.garch_fit(spark, data_dir).collect()
    assert sorted(fit[:2] for fit in fits) == [
        (t, len(returns)) for t, returns in eligible.items()
    ]
    grid = [(a / 20, b / 20) for a in range(20) for b in range(20 - a)]
    for ticker, _, alpha, beta, *metrics in fits:
        assert alpha >= 0 and beta >= 0 and alpha + beta < 1
        expected = reference_garch(eligible[ticker], alpha, beta)
        assert metrics == pytest.approx(expected, rel=1e-9)
        best_on_grid = max(
            reference_garch(eligible[ticker], *params)[0] for params in grid
        )
        assert metrics[0] >= best_on_grid - 1e-6


def test_smoothing_matches_brute_force_sum_over_state_paths():
    model = RegimeModel(np.array([0.5, 4.0]), np.array([[0.9, 0.1], [0.3, 0.7]]))
    returns = np.array([0.2, -3.0, 0.0, 1.5])
    state_weights = np.zeros((4, 2))
    transition_weights = np.zeros((2, 2))
    for path in map(np.array, itertools.product([0, 1], repeat=4)):
        densities = np.exp(-0.5 * returns**2 / model.variances[path]) / np.sqrt(
            model.variances[path]
        )
        weight = [0.75, 0.25][path[0]] * model.transitions[path[:-1], path[1:]].prod()
        weight *= densities[returns != 0].prod()
        state_weights[range(4), path] += weight
        np.add.at(transition_weights, (path[:-1], path[1:]), weight)
    padded = np.append(returns, [0, 0])[:, None]
    posteriors, transition_counts = model.smooth(padded, (np.arange(6) < 4)[:, None])
    np.testing.assert_allclose(
        posteriors[:4, 0], state_weights / state_weights[0].sum()
    )
    np.testing.assert_allclose(
        transition_counts, transition_weights / state_weights[0].sum()
    )


def test_synthetic_regimes_are_recovered_across_volatility_levels(spark):
    rng = np.random.default_rng(0)
    turbulent_masks = {
        f"T{n}": (np.arange(200 + 20 * n) // 40 + n) % 3 == 0 for n in range(10)
    }
    closes = {
        ticker: 50
        * np.exp(np.cumsum(rng.normal(0, 0.002 * (n + 1) * (1 + 2 * regimes))))
        for n, (ticker, regimes) in enumerate(turbulent_masks.items())
    }
    result = (
        label_regimes(make_price_series(spark, **closes))
        .orderBy("ticker", "date")
        .toPandas()
    )
    assert (
        (result.regime == "turbulent") == np.concatenate(list(turbulent_masks.values()))
    ).mean() > 0.9


def test_fit_regimes_converges_or_raises(spark, medium_market):
    sequences = materialize(
        build_return_sequences(Dataset(spark, medium_market).usable_bars())
    )
    with pytest.raises(ConvergenceError):
        fit_regimes(sequences, max_passes=2)
    converged_model = fit_regimes(sequences)
    refitted_model = fit_regimes(sequences, converged_model, max_passes=1)
    np.testing.assert_allclose(
        refitted_model.variances, converged_model.variances, rtol=0.01
    )


def test_factor_loadings_handle_long_histories(spark):
    returns = np.random.default_rng(0).normal(0, 0.01, (2, 9000))
    bars = make_price_series(
        spark, A=50 * np.exp(returns[0].cumsum()), B=50 * np.exp(returns[1].cumsum())
    )
    loadings = np.array(
        factor_loadings(build_return_vectors(bars)).drop("ticker").collect()
    )
    np.testing.assert_allclose(np.linalg.norm(loadings, axis=1), 1)


def assert_min_variance(weights, matrix):
    """Assert that the weights form a long-only minimum-variance portfolio, within tolerance.

    The smallest projection of any return vector onto the portfolio direction is a lower bound
    on the volatility of every long-only portfolio.
    """
    assert weights.weight.min() >= 0 and weights.weight.sum() == pytest.approx(
        1, abs=1e-9
    )
    np.testing.assert_allclose(weights.volatility, np.linalg.norm(matrix, axis=1))
    portfolio = weights.weight.to_numpy() @ matrix
    volatility = np.linalg.norm(portfolio)
    np.testing.assert_allclose(weights.portfolio_volatility, volatility, atol=1e-12)
    assert (
        volatility <= 1e-6
        or volatility <= 1.01 * (matrix @ portfolio).min() / volatility + 1e-6
    )


def test_min_variance_portfolio_is_optimal_on_market_data(spark, market):
    returns = run_sql(expected_sql("daily_returns"), market).to_pandas()
    clipped = returns.pivot(index="ticker", columns="date", values="log_return").clip(
        -0.2, 0.2
    )
    clipped = clipped[(clipped.count(axis=1) >= 200) & (clipped.abs().max(axis=1) > 0)]
    matrix = clipped.mul(np.sqrt(252 / clipped.count(axis=1)), axis=0).fillna(0)
    result = exposure.min_variance_portfolio(spark, market).orderBy("ticker").toPandas()
    assert list(result.ticker) == list(matrix.index)
    assert_min_variance(result, matrix.to_numpy())


@pytest.mark.parametrize("common", [0, 1], ids=["risk_can_vanish", "risk_remains"])
def test_small_working_set_reaches_min_variance_with_more_tickers_than_days(
    spark, common
):
    noise = np.random.default_rng(1).normal(0, 0.01, (301, 30))
    returns = np.repeat(noise[1:] + common * noise[0], 2, axis=0)
    closes = {
        f"T{n:03}": np.exp(np.append(0, row.cumsum())) for n, row in enumerate(returns)
    }
    vectors = build_return_vectors(make_price_series(spark, **closes), min_returns=30)
    result = min_variance_weights(vectors, entrants=40).orderBy("ticker").toPandas()
    assert_min_variance(result, returns * np.sqrt(252 / 30))


def test_injected_anomalies_score_highest(spark):
    noise = pd.DataFrame(np.random.default_rng(0).normal(0, 0.01, (300, 4)))
    rows = [
        make_bar(
            "A",
            day(n),
            c,
            int(1e4 * (1 + 20 * v)),
            open=c + o,
            high=c + 0.03 + r,
            low=c - 0.03,
        )
        for n, (c, o, r, v) in enumerate(
            zip(2 + noise[0].cumsum(), noise[1], noise[2], noise[3])
        )
    ]
    rows[100]["volume"] *= 100
    rows[150]["high"] *= 1.5
    rows[200]["open"] /= 2
    rows[299].update(
        {column: rows[299][column] * 100 for column in ("high", "low", "close")}
    )
    flagged = score_bars(make_df(spark, BARS, rows)).where("for_review")
    assert dict(flagged.select("date", "main_feature").collect()) == {
        day(100): "volume",
        day(150): "range",
        day(200): "gap",
        day(299): "move",
    }


@pytest.mark.parametrize(
    ("query", "score"),
    [
        (learning.market_regimes, "prob_turbulent"),
        (learning.bar_anomaly_scores, "anomaly_score"),
    ],
)
def test_every_usable_bar_gets_a_finite_score(spark, awkward_market, query, score):
    result = query(spark, awkward_market).toArrow()
    bars = run_sql(expected_sql("usable_bars"), awkward_market)
    assert_same_rows(result.select(["ticker", "date"]), bars.select(["ticker", "date"]))
    assert np.isfinite(result[score].to_numpy()).all()
