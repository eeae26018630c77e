"""What settled contracts say about forecasts, market prices and temperature reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocline.functions.timeutil import iso_instant, local_wall
from thermocline.operators import climate as CL
from thermocline.operators import markets as MK
from thermocline.session import sized_broadcast

TEMPERATURES = "TEMPERATURE (F)"


def settled_events(documents: DataFrame) -> DataFrame:
    """Each event whose latest collection is final and names a winner, with its contracts."""
    return MK.latest_documents(documents).filter(F.col("all_markets_finalized") & F.col("winning_market_ticker").isNotNull())


def yes_profit(won: Column) -> Column:
    """Cents earned by buying one yes at the ask; NULL without an ask."""
    return F.when(won, 100).otherwise(0) - F.col("ask_cents")


def no_profit(won: Column) -> Column:
    """Cents earned by buying one no at what the bid leaves of 100; NULL without a bid."""
    return F.col("bid_cents") - F.when(won, 100).otherwise(0)


def forecast_backtest(priced: DataFrame, settled: DataFrame) -> DataFrame:
    """Accuracy and trading result of priced forecasts per model and days ahead.

    ``priced`` has one row per forecast and contract, with ``model`` and ``lead_days``. A
    forecast trades one contract wherever its fair value is above the price of that side.
    """
    rows = priced.join(settled.select("event_ticker", "winning_market_ticker"), "event_ticker")
    won = F.col("ticker") == F.col("winning_market_ticker")
    error = lambda cents: F.when(F.col("mid_cents").isNotNull(), F.pow((F.col(cents) - F.when(won, 100).otherwise(0)) / 100, F.lit(2)))
    buys_yes = F.col("yes_fair_value_cents") > F.col("ask_cents")
    buys_no = F.col("no_fair_value_cents") > 100 - F.col("bid_cents")
    profit = F.when(buys_yes, yes_profit(won)).otherwise(0) + F.when(buys_no, no_profit(won)).otherwise(0)
    return rows.groupBy("model", "lead_days").agg(
        F.count_if(F.col("sort_pos") == 1).alias("forecast_count"), F.count("mid_cents").alias("contract_count"),
        F.avg(error("probability_pct")).alias("model_brier"), F.avg(error("mid_cents")).alias("market_brier"),
        (F.count_if(buys_yes) + F.count_if(buys_no)).alias("trade_count"), F.sum(profit).alias("profit_cents"))


def collected_prices(settled: DataFrame, events: DataFrame, contracts: DataFrame) -> DataFrame:
    """Every collected price of the settled events' contracts; the nested list counts before the separate listing."""
    wanted = settled.select("event_ticker")
    nested = (events.join(wanted, "event_ticker", "left_semi")
              .select("event_ticker", "collected_at_utc", F.explode("markets").alias("m")))
    listed = (contracts.join(wanted, "event_ticker", "left_semi")
              .join(nested.select(F.col("m.ticker").alias("ticker"), "collected_at_utc"), ["ticker", "collected_at_utc"], "left_anti"))
    columns = ["ticker", "strike_type", "yes_bid_dollars", "yes_ask_dollars", "last_price_dollars"]
    plain = nested.select("event_ticker", "collected_at_utc", *[F.col(f"m.{c}").alias(c) for c in columns])
    rows = plain.unionByName(listed.select("event_ticker", "collected_at_utc", *columns))
    return MK.with_prices(rows.select("event_ticker", "collected_at_utc", F.struct(*columns).alias("m")), F.col("m")).select(
        "event_ticker", "collected_at_utc", "m.ticker", "m.strike_type", "bid_cents", "ask_cents", "mid_cents")


def market_calibration(prices: DataFrame, settled: DataFrame, stations: DataFrame) -> DataFrame:
    """How often contracts won, per days ahead, kind of strike and band of ten cents, and what buying each side earned."""
    zones = sized_broadcast(stations.select("series_ticker", "time_zone"))
    events = settled.select("series_ticker", "event_ticker", "event_date", "winning_market_ticker").join(zones, "series_ticker")
    collected = F.to_date(local_wall(iso_instant("collected_at_utc"), F.col("time_zone")))
    rows = (prices.filter(F.col("mid_cents").isNotNull()).join(events, "event_ticker")
            .withColumn("lead_days", F.date_diff("event_date", collected)).filter("lead_days >= 0")
            .withColumn("price_band_cents", (F.floor(F.col("mid_cents") / 10) * 10).cast("int")))
    won = F.coalesce(F.col("ticker") == F.col("winning_market_ticker"), F.lit(False))
    total = lambda profit: F.coalesce(F.sum(profit), F.lit(0)).cast("long")
    return rows.groupBy("lead_days", "strike_type", "price_band_cents").agg(
        F.count("*").alias("contract_count"), F.avg("mid_cents").alias("avg_mid_cents"),
        F.avg(F.when(won, 100.0).otherwise(0.0)).alias("won_pct"),
        total(yes_profit(won)).alias("yes_profit_cents"), total(no_profit(won)).alias("no_profit_cents"))


def report_highs(canonical: DataFrame) -> DataFrame:
    """The maximum of each climate report: the number after the first line of temperatures that begins with MAXIMUM."""
    bodies = CL.section_bodies(canonical).filter(F.col("header") == TEMPERATURES)
    token = lambda pos, name: F.max(F.when(F.col("token_pos") == pos, F.col(name)))
    lines = CL.typed_values(bodies).groupBy("page_id", "line_no").agg(token(0, "token").alias("_first"), token(1, "value").alias("_value"))
    highs = lines.filter(F.col("_first") == "MAXIMUM").groupBy("page_id").agg(F.min_by("_value", "line_no").alias("report_high_f"))
    return canonical.select("page_id", F.col("station").alias("station_id"), F.col("summary_date").alias("event_date")).join(highs, "page_id").drop("page_id")


def reconcile_settlements(settled: DataFrame, stations: DataFrame, reports: DataFrame, official: DataFrame, sensor: DataFrame) -> DataFrame:
    """Each settled event's winning contract beside the day's reported, official and sensor highs.

    ``reports``, ``official`` and ``sensor`` have one row per ``station_id`` and ``event_date``.
    """
    winner = F.get(F.filter("contracts", lambda c: c["ticker"] == F.col("winning_market_ticker")), 0)
    events = settled.select("series_ticker", "event_ticker", "event_date", "winning_market_ticker", winner.alias("_won"))
    rows = events.join(sized_broadcast(stations.select("series_ticker", "station_id")), "series_ticker")
    for highs in (reports, official, sensor):
        rows = rows.join(highs, ["station_id", "event_date"], "left")
    return rows.select("station_id", "event_ticker", "event_date", "winning_market_ticker", "_won.strike_type", "_won.floor_strike",
                       "_won.cap_strike", "report_high_f", "official_high_f", "sensor_high_f",
                       MK.fits_strikes(F.col("report_high_f"), F.col("_won")).alias("report_agrees"))
