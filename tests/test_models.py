"""Tests for the model-fitting jobs: brute-force references, synthetic ground truth and holdout accuracy."""

import datetime as dt
import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from chainwright.analytics.smile import (
    prune_points,
    smile_outlier_pruning,
    smile_quadratic_fit,
)
from chainwright.models import ssvi
from chainwright.models.anomalies import quote_anomaly_scores
from chainwright.models.comovement import group_by_comovement
from chainwright.models.gap_fill import fill_gaps, iv_gap_fill_model
from chainwright.models.smile_factors import smile_factor_model
from chainwright.models.spread import spread_model
from chainwright.models.tiers import FEATURES, assign_tiers, liquidity_clusters
from chainwright.operators.standardize import one_per_pull
from chainwright.schemas import PULL_KEY, SMILE_KEY
from tests.awkward_feed import STALE_BID_ASK, write_tables
from tests.helpers import (
    assert_same_rows,
    black_scholes_price,
    create_df,
    make_quote,
    stated,
    to_pandas,
)

QUOTE_KEY = ["contract_symbol", "fetched_at"]
FETCH_DATE = dt.date(2025, 6, 18)


def load_standard_quotes(data_dir) -> pd.DataFrame:
    return to_pandas(stated(data_dir, "standard_quotes"))


def group_smile_points(data_dir):
    points = load_standard_quotes(data_dir).query(
        "bid > 0 and ask >= bid and implied_volatility.notna() and 0.5 <= moneyness <= 2"
        " and (moneyness < 1) == (is_put == 1)"
    )
    return (
        points.assign(x=np.log(points.moneyness))
        .sort_values("strike")
        .groupby(list(SMILE_KEY))
    )


def make_model_quote(
    strike, dte, volatility, option_type=None, half_spread=0.0, **overrides
):
    """Build a quote priced at the given volatility, defaulting to the out-of-the-money option type."""
    option_type = option_type or ("put" if strike < 100 else "call")
    price = black_scholes_price(
        1 if option_type == "call" else -1, 100.0, strike, dte / 365, volatility
    )
    terms = {
        "expiration": str(FETCH_DATE + dt.timedelta(dte)),
        "option_type": option_type,
    }
    prices = {"bid": price * (1 - half_spread), "ask": price * (1 + half_spread)}
    return (
        make_quote(**terms, **prices, strike=strike, yf_implied_volatility=volatility)
        | overrides
    )


def test_smile_fit_matches_least_squares_quadratic(spark, data_dir):
    expected = []
    for key, smile in group_smile_points(data_dir):
        if smile.x.nunique() >= 5:
            coefficients = np.polyfit(smile.x, smile.implied_volatility, 2)
            residuals = smile.implied_volatility - np.polyval(coefficients, smile.x)
            expected.append(
                (
                    *key,
                    len(smile),
                    *coefficients[::-1],
                    math.sqrt((residuals**2).mean()),
                )
            )
    fits = smile_quadratic_fit(spark, data_dir)
    assert_same_rows(
        fits, pd.DataFrame(expected, columns=fits.columns), rtol=1e-7, atol=1e-7
    )


def test_pruning_removes_the_largest_residual_in_each_round(spark, data_dir):
    expected = []
    for _, smile in group_smile_points(data_dir):
        for round_no in itertools.count(1):
            if smile.x.nunique() < 6:
                break
            fit = np.polyval(np.polyfit(smile.x, smile.implied_volatility, 2), smile.x)
            worst_idx = np.abs(smile.implied_volatility - fit).argmax()
            point = smile.iloc[worst_idx]
            if abs(point.implied_volatility - fit[worst_idx]) <= 0.02:
                break
            expected.append(
                (*point[QUOTE_KEY], round_no, point.implied_volatility, fit[worst_idx])
            )
            smile = smile.drop(point.name)
    outliers = smile_outlier_pruning(spark, data_dir)
    expected = pd.DataFrame(expected, columns=outliers.columns).astype(
        {"round_no": "int32"}
    )
    assert expected.round_no.max() > 1
    assert_same_rows(outliers, expected, rtol=1e-7)


@pytest.mark.parametrize("noise", [0.01, 0.05, 1.0])
def test_pruning_large_smiles_equals_refitting_after_every_removal(noise):
    rng = np.random.default_rng(3)
    sizes = [1_500, 7, 6, 5, 40, 400]
    smile_ids = np.repeat(np.arange(len(sizes)), sizes)
    x = np.concatenate(
        [np.sort(rng.uniform(-0.6, 0.6, size)).round(3) for size in sizes]
    )
    y = 0.3 + x * x + noise * rng.standard_t(3, len(x))
    removal_rounds = np.zeros(len(x), int)
    fits = np.zeros(len(x))
    for remaining in np.split(np.arange(len(x)), np.cumsum(sizes)[:-1]):
        for round_no in itertools.takewhile(
            lambda _: len(set(x[remaining])) > 5, itertools.count(1)
        ):
            fit = np.polyval(np.polyfit(x[remaining], y[remaining], 2), x[remaining])
            worst_idx = np.abs(y[remaining] - fit).argmax()
            if abs(y[remaining[worst_idx]] - fit[worst_idx]) <= 0.02:
                break
            removal_rounds[remaining[worst_idx]], fits[remaining[worst_idx]] = (
                round_no,
                fit[worst_idx],
            )
            remaining = np.delete(remaining, worst_idx)
    actual = prune_points(smile_ids, x, y, np.arange(len(x)), 0.02)
    np.testing.assert_allclose(actual, (removal_rounds, fits), atol=1e-8)


def test_smile_factors_match_principal_components(spark, data_dir):
    grid = to_pandas(stated(data_dir, "iv_surface_grid")).query("tenor_days == 60")
    smiles = (
        grid.pivot(index=list(PULL_KEY), columns="moneyness_pct", values="iv")
        .dropna()
        .sort_index()
    )
    daily_smiles = smiles.groupby(
        ["ticker", smiles.index.get_level_values("fetched_at").date]
    ).last()
    iv_changes = daily_smiles.groupby("ticker").diff().dropna()
    _, singular_values, vectors = np.linalg.svd(
        iv_changes - iv_changes.mean(), full_matrices=False
    )
    expected = [
        (
            factor,
            pct,
            len(iv_changes),
            var_ratio,
            loading * np.sign(max(vector, key=abs)),
        )
        for factor, var_ratio, vector in zip(
            (1, 2, 3), singular_values**2 / (singular_values**2).sum(), vectors
        )
        for pct, loading in zip(iv_changes.columns, vector)
    ]
    factors = sorted(map(tuple, smile_factor_model(spark, data_dir).collect()))
    np.testing.assert_allclose(factors, expected, atol=1e-8)


def test_spread_model_beats_median_baseline_on_held_out_days(spark, sample_dir):
    quotes = load_standard_quotes(sample_dir).query(
        "bid > 0 and bid_ask_spread_pct > 0"
    )
    result = to_pandas(spread_model(spark, sample_dir))
    assert_same_rows(
        result[[*QUOTE_KEY, "bid_ask_spread_pct"]],
        quotes[[*QUOTE_KEY, "bid_ask_spread_pct"]],
    )
    assert result.expected_spread_pct.between(0, 2, inclusive="right").all()

    actual = np.log(result.bid_ask_spread_pct)
    mae = (actual - np.log(result.expected_spread_pct))[result.is_test].abs().mean()
    assert (
        mae
        <= 0.45
        * (actual[result.is_test] - actual[~result.is_test].median()).abs().mean()
    )


def test_gap_fill_beats_per_ticker_median_baseline_on_held_out_days(spark, sample_dir):
    unexpired = load_standard_quotes(sample_dir).query("dte > 0 and moneyness.notna()")
    predictions = to_pandas(iv_gap_fill_model(spark, sample_dir))
    joined = predictions.merge(unexpired[[*QUOTE_KEY, "ticker"]])
    assert len(joined) == len(unexpired) == len(predictions)
    assert joined.predicted_iv.between(0, 5, inclusive="right").all()

    training = joined[~joined.is_test]
    test = joined[joined.is_test]
    medians = test.ticker.map(training.groupby("ticker").implied_volatility.median())
    baseline = medians.fillna(training.implied_volatility.median())
    mae = (test.implied_volatility - test.predicted_iv).abs().mean()
    assert mae <= 0.85 * (test.implied_volatility - baseline).abs().mean()


@pytest.mark.parametrize("job", [spread_model, iv_gap_fill_model])
def test_models_predict_despite_missing_features(spark, awkward_dir, job):
    predictions = to_pandas(job(spark, awkward_dir)).iloc[:, -1]
    assert len(predictions) > 0 and predictions.between(0, 5, inclusive="right").all()


def test_gap_fill_has_no_target_leakage(spark, tmp_path):
    strikes = (90.0, 95.0, 100.0, 105.0, 110.0)
    test_time = "2025-06-26T15:00:00Z"
    training = [
        make_model_quote(
            strike, 60, 0.02 * hour, fetch_timestamp=f"2025-06-18T{hour}:00:00Z"
        )
        for strike in strikes
        for hour in range(10, 20)
    ]

    def predict_atm_quote(atm_volatility):
        iv_by_strike = dict.fromkeys(strikes, 0.3) | {100.0: atm_volatility}
        test = [
            make_model_quote(k, 60, iv, fetch_timestamp=test_time)
            for k, iv in iv_by_strike.items()
        ]
        quotes = one_per_pull(create_df(spark, training + test))
        predictions = fill_gaps(quotes, f"{tmp_path}/{atm_volatility}")
        return predictions.filter(
            col("is_test") & col("contract_symbol").endswith("100000")
        ).first()

    baseline = predict_atm_quote(0.3)
    outlier = predict_atm_quote(2.0)
    assert baseline.predicted_iv == pytest.approx(outlier.predicted_iv)
    assert baseline.predicted_iv == pytest.approx(baseline.implied_volatility, abs=0.02)


def test_tier_inertia_is_close_to_converged_k_means(spark, data_dir):
    closes = to_pandas(stated(data_dir, "closing_quotes"))
    closes = closes.query("bid > 0 and bid_ask_spread_pct > 0 and open_interest >= 0")
    closes = closes.assign(volume=closes.volume.fillna(0).clip(lower=0))
    by_contract = closes.groupby("contract_symbol")
    means = by_contract[["bid_ask_spread_pct", "volume", "open_interest"]].mean()
    features = np.log(means + [0, 1, 1]).set_axis(list(FEATURES), axis=1)

    tiers = to_pandas(liquidity_clusters(spark, data_dir)).sort_values(
        "contract_symbol"
    )
    assert_same_rows(tiers.drop(columns="tier"), features.reset_index())
    spreads = tiers.groupby("tier").log_spread.mean()
    assert list(spreads.index) == [1, 2, 3, 4] and spreads.is_monotonic_increasing

    points = features / features.std(ddof=0)

    def compute_inertia(labels):
        return ((points - points.groupby(labels).transform("mean")) ** 2).sum().sum()

    def fit_k_means(seed):
        centers = points.sample(4, random_state=seed).to_numpy()
        for _ in range(100):
            labels = (
                ((points.to_numpy()[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
            )
            centers = points.groupby(labels).mean().to_numpy()
        return labels

    assert compute_inertia(tiers.tier.to_numpy()) <= 1.1 * min(
        compute_inertia(fit_k_means(seed)) for seed in range(10)
    )


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_each_distinct_point_gets_its_own_tier_despite_many_duplicates(spark, levels):
    rows = [(float(level), 1.0, 1.0) for level in [*[0] * 3_000, *range(levels)]]
    tiers = assign_tiers(
        create_df(spark, rows, ", ".join(f"{name} double" for name in FEATURES))
    )
    actual = tiers.select("log_spread", "tier").distinct().collect()
    assert sorted(map(tuple, actual)) == [(level, level + 1) for level in range(levels)]


def test_comovement_groups_transitively_linked_tickers_across_blocks(spark):
    rng = np.random.default_rng(5)
    days = [FETCH_DATE + dt.timedelta(day) for day in range(60)]
    series = [rng.normal(size=60)]
    for index in range(1, 30):
        series.append(
            rng.normal(size=60) * 0.5 + (0.87 * series[-1] if index % 10 else 0)
        )
    returns = pd.DataFrame(
        np.transpose(series), days, [f"T{n:02d}" for n in rng.permutation(30)]
    )
    returns = returns.mask(rng.random(returns.shape) < 0.1)
    returns["flat"], returns["young"] = 0.01, returns["T00"].dropna().iloc[:19]

    adjacency = (returns.corr(min_periods=20) >= 0.7).to_numpy() | np.eye(
        32, dtype=bool
    )
    reachability = np.linalg.matrix_power(adjacency, 32)
    expected = [
        (ticker, min(returns.columns[component]), component.sum(), neighbors.sum() - 1)
        for ticker, component, neighbors in zip(
            returns.columns, reachability, adjacency
        )
    ]
    assert (reachability != adjacency).any()

    rows = [(ticker, day, value) for (day, ticker), value in returns.stack().items()]
    input_df = create_df(
        spark, rows, "ticker string, trade_date date, log_return double"
    )
    groups = group_by_comovement(input_df, block_tickers=8)
    assert sorted(map(tuple, groups.collect())) == sorted(expected)


def test_surface_fit_recovers_known_parameters_despite_an_outlier(spark):
    rho, eta, atm_iv = -0.5, 1.1, 0.25

    def compute_ssvi_volatility(strike, dte):
        years = dte / 365
        z = eta * (math.log(strike / 100) - 0.053 * years) / (atm_iv * math.sqrt(years))
        return atm_iv * math.sqrt(
            (1 + rho * z + math.sqrt(z * z + 2 * rho * z + 1)) / 2
        )

    grid = itertools.product(np.arange(80.0, 121.0, 2.5).tolist(), (30, 90, 180))
    rows = [
        make_model_quote(strike, dte, compute_ssvi_volatility(strike, dte))
        for strike, dte in grid
    ]
    rows.append(make_model_quote(101.0, 90, 0.6))
    fits = ssvi.calibrate(one_per_pull(create_df(spark, rows))).collect()
    assert len(fits) == 3
    for fit in fits:
        assert (fit.rho, fit.eta, fit.atm_iv) == pytest.approx(
            (rho, eta, atm_iv), rel=0.03
        )


def test_fitted_surfaces_match_fresh_quotes_and_report_rmse(spark, data_dir):
    fits = to_pandas(ssvi.arbitrage_free_surface_fit(spark, data_dir)).drop(
        columns="dte"
    )
    points = group_smile_points(data_dir).obj.merge(fits, on=list(SMILE_KEY))
    years = points.dte / 365
    z = points.eta * (points.x - 0.053 * years) / np.sqrt(points.theta)
    variance = (
        points.theta
        / 2
        * (1 + points.rho * z + np.sqrt(z * z + 2 * points.rho * z + 1))
    )
    points["squared_miss"] = (
        points.implied_volatility - np.sqrt(variance / years)
    ) ** 2

    errors = points.groupby(list(SMILE_KEY))[["rmse", "squared_miss"]].mean()
    np.testing.assert_allclose(errors.rmse, np.sqrt(errors.squared_miss), atol=1e-9)
    # With stale quotes included, even the surface that generated the edge-case feed exceeds this bound.
    fresh_points = points[(points[["bid", "ask"]] != STALE_BID_ASK).any(axis=1)]
    assert (
        np.sqrt(fresh_points.groupby(list(SMILE_KEY)).squared_miss.mean()).median()
        < 0.03
    )
    assert errors.rmse.median() < 0.04


def test_fitted_surfaces_are_arbitrage_free(spark, data_dir):
    fits = to_pandas(ssvi.arbitrage_free_surface_fit(spark, data_dir)).sort_values(
        list(SMILE_KEY)
    )
    assert (
        fits.groupby(list(PULL_KEY)).ngroups
        == load_standard_quotes(data_dir).groupby(list(PULL_KEY)).ngroups
    )
    assert (fits.unfitted.notna() == fits.theta.isna()).all()
    fits = fits[fits.unfitted.isna()].drop(columns="unfitted")
    assert len(fits) == group_smile_points(data_dir).ngroups and fits.notna().all(
        axis=None
    )

    k = np.linspace(-3, 3, 601)
    theta, rho, eta = (fits[[name]].to_numpy() for name in ("theta", "rho", "eta"))
    phi = eta / np.sqrt(theta)
    root = np.sqrt((phi * k + rho) ** 2 + 1 - rho**2)
    variance = theta / 2 * (1 + rho * phi * k + root)
    slope = theta * phi / 2 * (rho + (phi * k + rho) / root)
    curvature = theta * phi**2 / 2 * (1 - rho**2) / root**3
    density = (
        (1 - k * slope / 2 / variance) ** 2
        - slope**2 / 4 * (1 / variance + 0.25)
        + curvature / 2
    )
    assert density.min() >= -1e-9

    same_snapshot = fits.duplicated(list(PULL_KEY)).to_numpy()[1:]
    assert np.diff(variance, axis=0)[same_snapshot].min() >= -1e-12


def test_only_injected_feed_errors_are_flagged_as_anomalies(spark, tmp_path):
    rng = np.random.default_rng(6)

    def make_valid_quote(strike, **overrides):
        noise = {"yf_implied_volatility": rng.normal(0.3, 0.003)}
        return make_model_quote(
            strike, 60, 0.3, None, rng.uniform(0.01, 0.04), **noise | overrides
        )

    # Synthetic errors: each passes the rule-based checks or at worst gets a null implied volatility.
    errors = {
        "spot in cents": {"spot_price": 10_000.0},
        "strike times ten": {"strike": 900.0},
        "wrong side": {"option_type": "call"},
        "absurd ask": {"ask": 19.0},
        "mispriced": {"bid": 4.0, "ask": 4.1},
    }
    rows = [
        make_valid_quote(strike)
        for strike in rng.uniform(80, 120, 1_000).round().tolist()
    ]
    rows += [
        make_valid_quote(90.0) | error | {"contract_symbol": name}
        for name, error in errors.items()
    ]
    scores = to_pandas(
        quote_anomaly_scores(spark, write_tables(tmp_path, option_quotes=rows))
    )
    assert len(scores) == len(rows)
    assert set(scores[scores.is_anomaly].contract_symbol) == set(errors)


def test_flags_stale_quotes_and_off_market_spots_in_sample_feed(spark, sample_dir):
    scores = to_pandas(quote_anomaly_scores(spark, sample_dir))
    fetch_times = pd.to_datetime(scores.fetch_timestamp, format="ISO8601", utc=True)
    scores["fetched_at"] = fetch_times.dt.tz_localize(None)
    scores_with_runs = scores.reset_index().merge(
        to_pandas(stated(sample_dir, "stale_quote_runs"))
    )
    stale_quotes = scores_with_runs.query("first_at < fetched_at <= last_at")
    audit = to_pandas(stated(sample_dir, "spot_price_audit")).query(
        "finding == 'off_market'"
    )
    off_market_quotes = scores.reset_index().merge(audit[list(PULL_KEY)])
    other_quotes = scores.drop([*stale_quotes["index"], *off_market_quotes["index"]])

    # A quote of a few cents can legitimately stay unchanged while the underlying moves by 0.5%.
    assert (
        stale_quotes.is_anomaly.mean() > 0.7
        and stale_quotes.query("bid >= 1").is_anomaly.mean() > 0.9
    )
    assert off_market_quotes.is_anomaly.mean() > 0.9
    assert other_quotes.is_anomaly.mean() < 0.03


def test_ticker_scores_are_stable_when_one_quote_is_added(spark, tmp_path):
    rng = np.random.default_rng(7)

    def make_chain(ticker, count, max_half_spread):
        half_spreads = [0.2, *np.linspace(0.01, max_half_spread, count - 1)]
        return [
            make_model_quote(100.0, 60, 0.3, None, half_spread, ticker=ticker)
            for half_spread in half_spreads
        ]

    rows = (
        make_chain("BIG", 3_000, 0.2)
        + make_chain("AAA", 199, 0.02)
        + make_chain("BBB", 200, 0.02)
    )
    feed_dir = write_tables(tmp_path, option_quotes=list(rng.permutation(rows)))
    max_scores = (
        to_pandas(quote_anomaly_scores(spark, feed_dir))
        .groupby("ticker")
        .anomaly_score.max()
    )
    assert max_scores.AAA == pytest.approx(max_scores.BBB, rel=0.02)
    assert max_scores.AAA > 2 * max_scores.BIG


def test_every_quote_gets_a_finite_score(spark, data_dir):
    scores = to_pandas(quote_anomaly_scores(spark, data_dir))
    assert len(scores) == stated(data_dir, "history_backfill").num_rows
    assert np.isfinite(scores.anomaly_score).all()
