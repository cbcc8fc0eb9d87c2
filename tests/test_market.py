"""Tests for market reports with no SQL equivalent, using Python reference implementations and handcrafted trades."""

import math
from datetime import date
from random import Random

import pytest
from pyspark.sql.functions import concat, lit, unix_date

from tapemill.catalog import load_reference_sql
from tapemill.functions.clock import DAY, HOUR, MINUTE, SECOND
from tapemill.market import candles, cross_rates, net_flow, queries, slices
from tapemill.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_quantile, assert_rows_equal
from tests.tapes import (
    T0,
    Trade,
    compute_reference_bars,
    create_df,
    group_rows,
    read_trades,
    group_usable_rows,
)


def compute_reference_delta_bars(trades: list[Trade], limit: float) -> list[tuple]:
    rows = []
    for market_day, day_trades in group_usable_rows(
        trades, lambda trade: (*trade.market, trade.timestamp // DAY)
    ).items():
        ms_bars, open_bar, bar_no = compute_reference_bars(day_trades), [], 1
        for ms_bar in ms_bars:
            open_bar.append(ms_bar)
            bar_trades = [trade for part in open_bar for trade in part.trades]
            delta = round(
                sum(trade.sign * trade.price * trade.amount for trade in bar_trades), 6
            )
            if abs(delta) >= limit or ms_bar is ms_bars[-1]:
                time_range = (open_bar[0].time_us, ms_bar.time_us)
                volume = sum(trade.amount for trade in bar_trades)
                rows.append(
                    (
                        *market_day,
                        bar_no,
                        *time_range,
                        len(bar_trades),
                        volume,
                        delta,
                        abs(delta) >= limit,
                    )
                )
                open_bar, bar_no = [], bar_no + 1
    return rows


@pytest.mark.parametrize(
    "limit, span, batch_rows", [(25_000.0, HOUR, 10_000), (500.0, SECOND, 3)]
)
def test_delta_bars_match_sequential_reference(
    spark, data_dir, settings, limit, span, batch_rows
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    bars_df = net_flow.build_net_flow_bars(
        read_table(spark, data_dir, "trades"), limit, span
    )
    assert_rows_equal(
        bars_df.withColumn("day", unix_date("day")),
        compute_reference_delta_bars(read_trades(data_dir), limit),
    )


def test_delta_bar_closes_at_limit_despite_floating_point_error(spark):
    trades = [
        Trade(T0 + 1000 * i, amount=amount, price=1.0)
        for i, amount in enumerate((0.7, 0.2, 0.1, 0.5))
    ]
    bars_df = net_flow.build_net_flow_bars(
        create_df(spark, "trades", trades), limit=1.0
    )
    assert_rows_equal(
        bars_df.select("bar_no", "trade_count", "closed"), [(1, 3, True), (2, 1, False)]
    )


def test_spot_price_is_forward_filled_across_segments(spark, awkward_dir):
    trades_df, instruments_df = (
        read_table(spark, awkward_dir, name) for name in ("trades", "instruments")
    )
    basis_df = cross_rates.compute_spot_basis(trades_df, instruments_df, segment_rows=2)
    assert_matches_sql(
        basis_df, load_reference_sql(queries.derivative_basis), awkward_dir
    )


def test_usd_rates_use_shortest_conversion_paths_per_day(spark):
    def make_spot_trade(pair, price, amount=1.0, time=T0):
        return Trade(time, amount=amount, price=price, symbol=pair)

    trades = [
        make_spot_trade("A/USD", 10.0),
        make_spot_trade("A/USD", 20.0, amount=3.0),
        make_spot_trade("E/USD", 5.0),
        make_spot_trade("B/A", 2.0),
        make_spot_trade("B/E", 9.0),
        make_spot_trade("C/B", 0.5),
        make_spot_trade("D/C", 2.0),
        make_spot_trade("A/C", 999.0),
        make_spot_trade("USD/A", 999.0),
        make_spot_trade("USD/F", 999.0),
        make_spot_trade("X/Y", 999.0),
        make_spot_trade("Y/X", 999.0),
        make_spot_trade("B/A", 999.0, time=T0 + DAY),
        make_spot_trade("E/USD", 6.0, time=T0 + DAY),
    ]
    instruments = [
        ("north", pair, "spot", *pair.split("/"))
        for pair in {trade.symbol for trade in trades}
    ]
    instruments.append(("north", "AAA", "perpetual", "D", "USD"))
    rates_df = cross_rates.compute_usd_rates(
        create_df(spark, "trades", [*trades, Trade()]),
        create_df(spark, "instruments", instruments),
    )
    first_day_rates = [
        ("A", 1, 17.5, 2),
        ("E", 1, 5.0, 1),
        ("B", 2, 40.0, 2),
        ("C", 3, 20.0, 1),
        ("D", 4, 40.0, 1),
    ]
    assert_rows_equal(
        rates_df,
        [
            *[(date(2022, 1, 2), *rate) for rate in first_day_rates],
            (date(2022, 1, 3), "E", 1, 6.0, 1),
        ],
    )


def test_usd_rates_match_breadth_first_search(spark, data_dir):
    instruments_df = (
        read_table(spark, data_dir, "instruments")
        .filter("kind = 'spot'")
        .dropna(subset="base_asset")
    )
    base, quote = (
        {row[:2]: row[name] for row in instruments_df.collect()}
        for name in ("base_asset", "quote_asset")
    )
    spot_trades = [trade for trade in read_trades(data_dir) if trade.market in base]
    expected = []
    for day, trades in group_usable_rows(
        spot_trades, lambda trade: trade.timestamp // DAY
    ).items():
        rates, hops = {"USD": 1.0}, 0
        while frontier := [
            t
            for t in trades
            if quote[t.market] in rates and base[t.market] not in rates
        ]:
            hops += 1
            for asset, asset_trades in group_rows(
                frontier, lambda trade: base[trade.market]
            ).items():
                usd_notional = sum(
                    trade.amount * trade.price * rates[quote[trade.market]]
                    for trade in asset_trades
                )
                rates[asset] = usd_notional / sum(
                    trade.amount for trade in asset_trades
                )
                expected.append((day, asset, hops, rates[asset], len(asset_trades)))
    assert_rows_equal(
        queries.usd_conversion_rates(spark, data_dir).withColumn(
            "day", unix_date("day")
        ),
        expected,
    )


def test_turnover_is_converted_at_same_day_rate(spark):
    instruments = [
        ("north", "A/USD", "spot", "A", "USD"),
        ("north", "AAA", "perpetual", "B", "A"),
    ]
    trades = [
        Trade(price=4.0, symbol="A/USD"),
        Trade(),
        Trade(T0, "sell", 3.0),
        Trade(T0 + DAY),
        Trade(symbol="X"),
    ]
    turnover_df = cross_rates.compute_usd_turnover(
        create_df(spark, "trades", trades), create_df(spark, "instruments", instruments)
    )
    expected = [
        ("A/USD", 4.0, 4.0, 4.0),
        ("AAA", 400.0, 1600.0, -800.0),
        ("AAA", 100.0, None, None),
    ]
    expected.append(("X", 100.0, None, None))
    assert_rows_equal(
        turnover_df.select("symbol", "notional", "usd_notional", "usd_delta"), expected
    )


def test_approx_tier_bounds_match_bar_size_quantiles(spark, dense_dir):
    trades_by_market = group_usable_rows(
        read_trades(dense_dir), lambda trade: trade.market
    )
    bounds_by_market = {
        (row.exchange, row.symbol): row
        for row in queries.approx_tier_bounds(spark, dense_dir).collect()
    }
    assert bounds_by_market.keys() == trades_by_market.keys()
    for market, row in bounds_by_market.items():
        sizes = [bar.size for bar in compute_reference_bars(trades_by_market[market])]
        assert row.bar_count == len(sizes)
        for estimate, quantile in (
            (row.size_p50, 0.5),
            (row.size_p90, 0.9),
            (row.size_p99, 0.99),
        ):
            assert_quantile(estimate, quantile, sizes)


def test_turnover_includes_every_traded_market(spark, medium_dir):
    markets = {row[:2] for row in queries.dollar_turnover(spark, medium_dir).collect()}
    assert (
        markets
        == group_usable_rows(read_trades(medium_dir), lambda trade: trade.market).keys()
    )


@pytest.mark.parametrize(
    "first, second, slice_no",
    [(9e20, 1e20, 45), (3e40, 1e40, 37), (1.5e308, 0.5e308, 37)],
)
def test_volume_slices_preserve_proportions_of_extreme_amounts(
    spark, first, second, slice_no
):
    slices_df = slices.volume_slices(
        create_df(
            spark,
            "trades",
            [Trade(T0, amount=first), Trade(T0 + SECOND, amount=second)],
        )
    )
    assert_rows_equal(
        slices_df.select("slice_no", "volume"), [(0, first), (slice_no, second)]
    )


def test_vpin_is_volume_imbalance_ratio_over_trailing_slices(spark):
    fills = [
        ("buy", 4.0),
        ("buy", 3.0),
        ("sell", 1.0),
        ("buy", 1.0),
        ("sell", 1.0),
        ("sell", 2.0),
    ]
    trades = [
        Trade(T0 + i // 3 * DAY + i * SECOND, *fill) for i, fill in enumerate(fills)
    ]
    vpin_df = slices.compute_vpin(create_df(spark, "trades", trades), slices=2)
    expected = [(0, 1, 1.0), (1, 2, 0.75), (0, 2, 1 / 3), (1, 2, 0.5)]
    assert_rows_equal(vpin_df.select("slice_no", "window_slices", "vpin"), expected)


def test_index_price_is_median_of_usd_spot_and_perpetual_markets(spark):
    specs = {"S": ("spot", "USD"), "P": ("perpetual", "USD"), "Q": ("spot", "USD")}
    specs |= {"F": ("future", "USD"), "E": ("spot", "EUR")}
    instruments_df = create_df(
        spark,
        "instruments",
        [
            ("north", symbol, kind, "A", quote)
            for symbol, (kind, quote) in specs.items()
        ],
    )
    fills = [("S", 1.0, 100.0), ("S", 3.0, 104.0), ("P", 1.0, 101.0), ("Q", 1.0, 202.0)]
    fills += [("F", 1.0, 1.0), ("E", 1.0, 1.0)]
    trades_df = create_df(
        spark,
        "trades",
        [
            Trade(symbol=symbol, amount=amount, price=price)
            for symbol, amount, price in fills
        ],
    )
    assert_rows_equal(
        cross_rates.compute_index_prices(trades_df, instruments_df),
        [("A", T0, 3, 103.0, 1e4 * math.log(2), 715.0)],
    )


@pytest.mark.parametrize("width_s", [60, 86400])
def test_open_and_close_are_ordered_by_time_id_and_exact_price(spark, width_s):
    rng, trades = Random(1), []
    timestamps = [T0, T0 + 1, T0 + MINUTE - 1, T0 + 2**26, T0 + DAY - 1, -1, -MINUTE]
    ids = [None, -(2**63), -1, 0, 1, 2**37 - 1, 2**37, 2**63 - 1]
    for symbol in map(str, range(600)):
        sampled_timestamps = rng.sample(timestamps, 2)
        sampled_ids = rng.sample(ids, 2)
        price_levels = rng.choices(
            [5e-324, 1e-310, 0.1, math.sqrt(2), math.nextafter(2, 0), 100.0, 1.7e308],
            k=2,
        )
        for _ in range(12):
            price = math.nextafter(
                rng.choice(price_levels), math.inf, steps=rng.randrange(3)
            )
            trades.append(
                Trade(
                    rng.choice(sampled_timestamps),
                    price=price,
                    id=rng.choice(sampled_ids),
                    symbol=symbol,
                )
            )
    candle_rows = candles.candles(
        create_df(spark, "trades", trades), [width_s]
    ).collect()
    sorted_trades = sorted(trades, key=lambda trade: trade.place)
    trades_by_candle = group_rows(
        sorted_trades,
        lambda trade: (
            trade.symbol,
            trade.timestamp - trade.timestamp % (width_s * SECOND),
        ),
    )
    expected = {
        key: (group[0].price, group[-1].price)
        for key, group in trades_by_candle.items()
    }
    assert {
        (row.symbol, row.start_us): (row.open_price, row.close_price)
        for row in candle_rows
    } == expected


def test_candles_support_string_ids(spark):
    trades_df = create_df(
        spark, "trades", [Trade(id=9, price=1.0), Trade(id=10, price=2.0)]
    )
    candles_df = candles.candles(
        trades_df.withColumn("id", concat(lit("t"), "id")), [60]
    )
    assert_rows_equal(candles_df.select("open_price", "close_price"), [(2.0, 1.0)])
