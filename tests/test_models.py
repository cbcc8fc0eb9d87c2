"""Test models against NumPy references, and trained models by their accuracy on the held-out day."""

import math
import statistics
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    pmod,
    try_to_timestamp,
    unix_micros,
    when,
)

from tapemill.functions.clock import DAY, HOUR, MILLISECOND, MINUTE, SECOND, floor_time
from tapemill.models import queries
from tapemill.models.common_factor import fit_flow_factor, find_leading_eigenpair
from tapemill.models.comovement import find_comovement_groups
from tapemill.models.forced_trades import estimate_liquidation_flow, score_liquidations
from tapemill.models.price_direction import score_price_direction
from tapemill.models.regimes import cluster_market_hours
from tapemill.models.size_tiers import cluster_bar_sizes
from tapemill.models.trade_side import score_trade_sides
from tapemill.models.volume_forecast import forecast_hourly_volume
from tapemill.sources.history import clean_history
from tapemill.sources.tables import read_table
from tests.compare import assert_rows_equal
from tests.tapes import (
    T0,
    Trade,
    compute_reference_bars,
    create_df,
    group_rows,
    read_trades,
    group_usable_rows,
)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    assert scores.between(0, 1).all()
    labels = labels.astype(bool)
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def read_trades_by_market(data_dir: str) -> dict:
    return group_usable_rows(read_trades(data_dir), lambda trade: trade.market)


def group_trades_by_hour(trades: list[Trade]) -> dict:
    return group_rows(trades, lambda trade: trade.timestamp // HOUR)


def test_trade_side_model_is_accurate_without_label_leakage(spark, medium_dir):
    trades = read_table(spark, medium_dir, "trades")
    scored = score_trade_sides(trades)
    labeled = scored.where(col("side").isin("buy", "sell")).toPandas()
    assert compute_roc_auc(labeled.side == "buy", labeled.p_buy) > 0.85

    is_training = col("timestamp") < int(labeled.timestamp.min()) // DAY * DAY
    masked_scores = score_trade_sides(
        trades.withColumn("side", when(is_training, col("side")))
    )
    assert_rows_equal(masked_scores.drop("side"), scored.drop("side"))


def test_trade_side_model_scores_all_latest_day_trades_including_duplicates(
    spark, awkward_dir
):
    *_, latest_trades = group_usable_rows(
        read_trades(awkward_dir), lambda trade: trade.timestamp // DAY
    ).values()
    scored = (
        queries.trade_side_model(spark, awkward_dir)
        .where(col("p_buy").between(0, 1))
        .drop("p_buy")
    )
    assert_rows_equal(
        scored,
        [
            (*t.market, t.timestamp, t.id, t.side, t.price, t.amount)
            for t in latest_trades
        ],
    )


def test_liquidation_model_is_accurate_without_label_leakage(spark, large_dir):
    history = read_table(spark, large_dir, "history_trades")
    scored = score_liquidations(history)
    labeled = scored.dropna(subset="forced").toPandas()
    assert compute_roc_auc(labeled.forced, labeled.p_forced) > 0.9

    is_held_out = (
        unix_micros(try_to_timestamp("time")) >= int(labeled.time_us.min()) // DAY * DAY
    )
    masked_label = when(is_held_out, concat(lit("?"), "liquidation")).otherwise(
        col("liquidation")
    )
    masked_scores = score_liquidations(history.withColumn("liquidation", masked_label))
    assert_rows_equal(masked_scores.drop("forced"), scored.drop("forced"))


def test_estimates_held_out_liquidation_flow_from_unlabeled_trades(spark, large_dir):
    history = read_table(spark, large_dir, "history_trades")
    labeled = clean_history(history).toPandas()
    latest_day = int(labeled.time_us.max()) // DAY * DAY
    held_out, hourly_delta = [], Counter()
    for row in labeled[labeled.time_us >= latest_day].dropna().itertuples():
        side = "buy" if row.direction > 0 else "sell"
        held_out.append(
            Trade(row.time_us, side, row.size, row.price, symbol=row.market)
        )
        hourly_delta[row.market, row.time_us // HOUR * HOUR] += (
            row.forced * row.direction * row.size
        )

    training = history.where(unix_micros(try_to_timestamp("time")) < latest_day)
    estimates = (
        estimate_liquidation_flow(create_df(spark, "trades", held_out), training)
        .where("trade_count >= 20")
        .toPandas()
    )
    expected = pd.Series(
        [hourly_delta[key] for key in zip(estimates.symbol, estimates.start_us)]
    )
    assert (estimates.forced_delta / estimates.volume).corr(
        expected / estimates.volume
    ) > 0.8


def test_liquidation_estimate_is_insensitive_to_timestamp_precision(spark, medium_dir):
    trades, history = (
        read_table(spark, medium_dir, name) for name in ("trades", "history_trades")
    )

    def estimate_count(offset_us):
        shifted = trades.withColumn(
            "timestamp", floor_time("timestamp", MILLISECOND) + offset_us
        )
        return (
            estimate_liquidation_flow(shifted.dropna(subset="id"), history)
            .agg(F.sum("forced_trades"))
            .first()[0]
        )

    assert estimate_count(pmod("id", lit(1000))) == pytest.approx(
        estimate_count(0), rel=0.05
    )


def test_liquidation_model_scores_each_usable_latest_day_row_once(spark):
    def make_row(trade_id, time, flag="False", size="1", market="AAA"):
        return trade_id, market, "?", size, "buy", flag, time

    midnight = "2022-01-02T00:00:00Z"
    included = [
        make_row("1", midnight, " YES "),
        make_row("1", midnight, " YES "),
        make_row(None, "2022-01-01T19:00:01-05:00", "n/a"),
    ]
    excluded = [
        make_row("2", "2022-01-02T05:00:00+05:30"),
        make_row("3", ""),
        make_row("4", midnight, size="0"),
    ]
    history = create_df(
        spark,
        "history_trades",
        [*included, *excluded, make_row("5", midnight, market=None)],
    )
    assert_rows_equal(
        score_liquidations(history),
        [("AAA", "1", T0, True, 0.5), ("AAA", None, T0 + SECOND, None, 0.5)],
    )


def test_price_direction_model_is_predictive_without_lookahead(spark, medium_dir):
    trades = read_table(spark, medium_dir, "trades")
    scored = score_price_direction(trades)
    held_out = scored.toPandas()
    assert compute_roc_auc(held_out.went_up, held_out.p_up) > 0.6

    noon = int(held_out.start_us.min()) // DAY * DAY + 12 * HOUR
    factor = when(col("timestamp") >= noon, 1 + col("timestamp") % 7).otherwise(1)
    perturbed_trades = trades.withColumns(
        {name: col(name) * factor for name in ("price", "amount")}
    )
    morning_scores = [
        df.where(col("start_us") < noon)
        for df in (score_price_direction(perturbed_trades), scored)
    ]
    assert_rows_equal(*[df.drop("went_up") for df in morning_scores])


def test_price_direction_example_requires_next_interval_on_same_day(spark):
    closes = {0: 100.0, 1: 101.0, 2: 101.0, 4: 90.0, 287: 95.0, 288: 96.0}
    trades = [
        Trade(T0 + interval * 5 * MINUTE, price=price)
        for interval, price in closes.items()
    ]
    scored = score_price_direction(create_df(spark, "trades", trades)).select(
        "start_us", "went_up", "p_up"
    )
    assert_rows_equal(scored, [(T0, True, 0.5), (T0 + 5 * MINUTE, False, 0.5)])


def test_single_class_training_data_gives_neutral_probability(spark):
    trades = [Trade(T0, "buy"), Trade(T0 + HOUR, "unknown"), Trade(T0 + DAY, "sell")]
    assert_rows_equal(
        score_trade_sides(create_df(spark, "trades", trades)).select("side", "p_buy"),
        [("sell", 0.5)],
    )


def test_volume_forecast_beats_previous_hour_and_trailing_mean_baselines(
    spark, large_dir
):
    volumes = Counter()
    for trade in read_trades(large_dir):
        if trade.is_usable:
            volumes[trade.market, trade.timestamp // HOUR] += trade.amount

    errors = []
    for row in queries.volume_forecast(spark, large_dir).collect():
        market, hour = (row.exchange, row.symbol), row.hour_us // HOUR
        assert (
            row.log_volume == pytest.approx(math.log1p(volumes[market, hour]))
            and row.forecast >= 0
        )
        mean = statistics.fmean(
            math.log1p(volumes[market, hour // 24 * 24 - lag]) for lag in range(1, 73)
        )
        errors.append(
            np.array([row.forecast, math.log1p(volumes[market, hour - 1]), mean])
            - row.log_volume
        )
    model_mse, *baseline_mses = np.mean(np.square(errors), axis=0)
    assert model_mse < min(baseline_mses)


def test_volume_forecast_trains_on_old_history(spark):
    rng = Random(1)
    recent_trades = [
        Trade(T0 + hour * HOUR, amount=rng.uniform(1, 9)) for hour in range(96)
    ]
    old_trades = [
        Trade(T0 - 200 * DAY + hour * HOUR, amount=1.0 + 50 * (hour % 2))
        for hour in range(240)
    ]
    totals = [
        forecast_hourly_volume(create_df(spark, "trades", rows))
        .agg(count("*"), F.sum("forecast"))
        .first()
        for rows in (recent_trades, [*recent_trades, *old_trades, Trade(0)])
    ]
    assert (
        totals[0][0] == totals[1][0] == 24 and abs(totals[0][1] - totals[1][1]) > 0.01
    )


def test_volume_forecast_covers_known_markets_without_lookahead(spark):
    rng = Random(1)
    trades = [
        Trade(T0 + hour * HOUR, amount=rng.uniform(1, 9), symbol=symbol)
        for symbol in "AB"
        for hour in range(60)
    ]
    spikes = [Trade(T0 + 59 * HOUR, amount=1e6, symbol=symbol) for symbol in "AC"]
    forecasts = [
        forecast_hourly_volume(create_df(spark, "trades", rows))
        for rows in (trades, trades + spikes)
    ]
    assert_rows_equal(forecasts[1].groupBy("symbol").count(), [("A", 24), ("B", 24)])
    assert_rows_equal(
        *[
            df.where(col("hour_us") <= T0 + 59 * HOUR).drop("log_volume")
            for df in forecasts
        ]
    )


def test_price_impact_matches_ridge_regression(spark, data_dir):
    expected = []
    for market, trades in read_trades_by_market(data_dir).items():
        flows, returns_bps = [], []
        for interval in group_rows(
            trades, lambda trade: trade.timestamp // (5 * MINUTE)
        ).values():
            flows.append(
                [
                    sum(
                        bar.flow
                        for bar in compute_reference_bars(interval)
                        if bar.tier == tier
                    )
                    for tier in range(1, 5)
                ]
            )
            ordered = sorted(interval, key=lambda trade: trade.place)
            returns_bps.append(1e4 * math.log(ordered[-1].price / ordered[0].price))
        betas, *_ = np.linalg.lstsq(
            np.vstack([flows, np.eye(4)]), [*returns_bps, 0, 0, 0, 0]
        )
        expected.append((*market, len(returns_bps), *betas.tolist()))
    assert_rows_equal(queries.tier_price_impact_fit(spark, data_dir), expected)


def test_regimes_are_compact_and_assign_hours_to_nearest_centroid(spark, medium_dir):
    hours = queries.flow_regimes(spark, medium_dir).toPandas()
    points = hours[["activity", "imbalance"]] / hours[["activity", "imbalance"]].std()
    centroids = points.groupby(hours.regime).mean()
    assert list(centroids.index) == [1, 2, 3, 4]
    distances = np.square(points.to_numpy()[:, None] - centroids.to_numpy()).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) + 1 == hours.regime) >= 0.98
    assert (
        distances[hours.index, hours.regime - 1].sum()
        <= 0.45 * np.square(points - points.mean()).to_numpy().sum()
    )


def test_regimes_skip_low_activity_hours_and_handle_fewer_points_than_clusters(spark):
    sides_by_hour = {0: ["buy"] * 5, 1: ["buy"] * 3 + [None] * 12, 2: ["buy"] * 4}
    trades = [
        Trade(T0 + hour * HOUR, side)
        for hour, sides in sides_by_hour.items()
        for side in sides
    ]
    hours = cluster_market_hours(create_df(spark, "trades", trades)).drop(
        "exchange", "symbol"
    )
    assert_rows_equal(
        hours, [(T0, math.log(0.5), 1.0, 1), (T0 + HOUR, math.log(1.5), -0.6, 2)]
    )


@pytest.mark.parametrize("split_bits", [10, 3])
def test_size_tiers_match_reference_kmeans_regardless_of_bin_width(
    spark, data_dir, split_bits
):
    expected = []
    for market, trades in read_trades_by_market(data_dir).items():
        log_sizes = [
            math.log(bar.size) for bar in compute_reference_bars(trades) if bar.size > 0
        ]
        centroids = [
            min(log_sizes) + (max(log_sizes) - min(log_sizes)) * eighths / 8
            for eighths in (1, 3, 5, 7)
        ]
        for _ in range(20):
            clusters = [[] for _ in centroids]
            for log_size in log_sizes:
                distances = [abs(log_size - centroid) for centroid in centroids]
                clusters[
                    [distance <= min(distances) + 1e-9 for distance in distances].index(
                        True
                    )
                ].append(log_size)
            centroids = [
                statistics.fmean(cluster or [centroid])
                for cluster, centroid in zip(clusters, centroids)
            ]
        expected += [
            (*market, n + 1, math.exp(centroids[n]), len(clusters[n])) for n in range(4)
        ]
    trades = read_table(spark, data_dir, "trades")
    assert_rows_equal(cluster_bar_sizes(trades, split_bits=split_bits), expected)


def generate_correlated_market_trades() -> list[Trade]:
    """Generate trades for a chain of markets in which only nearby markets are strongly correlated.

    Also includes an independent market, a constant-price market and one with a short history.
    """
    rng, trades = np.random.default_rng(1), []
    factor_a, factor_b = rng.normal(0, 0.01, (2, 70))
    returns = {
        f"chain{step}": np.cos(step * 0.4) * factor_a + np.sin(step * 0.4) * factor_b
        for step in range(8)
    }
    returns |= {
        "apart": rng.normal(0, 0.01, 70),
        "flat": np.zeros(70),
        "short": factor_a[:20],
        "雲": factor_a,
    }
    for symbol, symbol_returns in returns.items():
        hourly_prices = [
            (hour, price)
            for hour, price in enumerate(np.exp(symbol_returns.cumsum()).tolist())
            if rng.random() > 0.1
        ]
        for hour, price in hourly_prices:
            trades += [
                Trade(T0 + hour * HOUR, price=trade_price, symbol=symbol)
                for trade_price in (price, price, 9.0)
            ]
    return trades


@pytest.mark.parametrize("block_markets", [3, 256])
def test_comovement_groups_match_all_pairs_reference(spark, block_markets):
    trades = generate_correlated_market_trades()
    returns = {}
    for market, market_trades in group_usable_rows(
        trades, lambda trade: trade.market
    ).items():
        prices = {
            hour: statistics.median(trade.price for trade in hour_trades)
            for hour, hour_trades in group_trades_by_hour(market_trades).items()
        }
        returns[market] = {
            hour: math.log(prices[hour] / prices[hour - 1])
            for hour in prices
            if hour - 1 in prices
        }
    degrees, groups = Counter(), {market: {market} for market in returns}
    for pair in combinations(returns, 2):
        common_hours = sorted(returns[pair[0]].keys() & returns[pair[1]].keys())
        left, right = (
            [returns[market][hour] for hour in common_hours] for market in pair
        )
        if (
            len(common_hours) >= 24
            and any(left)
            and any(right)
            and statistics.correlation(left, right) >= 0.8
        ):
            degrees.update(pair)
            merged = groups[pair[0]] | groups[pair[1]]
            groups |= dict.fromkeys(merged, merged)

    assert max(map(len, groups.values())) > max(degrees.values()) + 1
    expected = [
        (*market, degrees[market], len(group), *min(group))
        for market, group in groups.items()
    ]
    assert_rows_equal(
        find_comovement_groups(
            create_df(spark, "trades", trades), block_markets=block_markets
        ),
        expected,
    )


@pytest.mark.parametrize("max_directions", [4, 128])
def test_common_factor_matches_leading_eigenvector(spark, small_dir, max_directions):
    def compute_imbalance(trades):
        return sum(trade.sign * trade.amount for trade in trades) / sum(
            trade.amount for trade in trades
        )

    markets = read_trades_by_market(small_dir)
    imbalances = pd.DataFrame(
        {
            hour: compute_imbalance(hour_trades)
            for hour, hour_trades in group_trades_by_hour(market_trades).items()
        }
        for market_trades in markets.values()
    )
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(imbalances.fillna(0)))
    loadings = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())
    result = fit_flow_factor(
        read_table(spark, small_dir, "trades"), max_directions
    ).toPandas()
    result = result.set_index(["exchange", "symbol"]).sort_index()
    assert list(result.index) == list(markets)
    assert result.loading.to_numpy() == pytest.approx(loadings, abs=1e-5)
    assert result.explained_share.to_numpy() == pytest.approx(
        eigenvalues[-1] / eigenvalues.sum()
    )


@pytest.mark.parametrize("hours", [1, 3])
def test_common_factor_is_null_for_zero_variance(spark, hours):
    fills = [("buy", 0.7), ("sell", 0.2)]
    trades = [
        Trade(T0 + hour * HOUR, *fill, symbol=symbol)
        for hour in range(hours)
        for symbol in "AB"
        for fill in fills
    ]
    assert_rows_equal(
        fit_flow_factor(create_df(spark, "trades", trades)),
        [("north", symbol, None, None) for symbol in "AB"],
    )


def test_eigensolver_raises_on_non_convergence():
    with pytest.raises(ArithmeticError):
        find_leading_eigenpair(
            lambda vectors: np.linspace(1, 2, 500)[:, None] * vectors,
            500,
            1,
            max_products=3,
        )
