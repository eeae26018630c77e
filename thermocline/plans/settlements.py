"""Jobs over settled contract events: forecast and market accuracy, and the temperatures behind each settlement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.functions.timeutil import local_wall
from thermocline.operators import bulletins as BU
from thermocline.operators import climate as CL
from thermocline.operators import settlements as ST
from thermocline.plans import documents as D
from thermocline.plans import forecasts as FP
from thermocline.plans import markets as MP
from thermocline.plans import sensors as SP
from thermocline.plans import weather as W
from thermocline.session import materialized
from thermocline.sources.tables import read_table


def settled(spark: SparkSession, root: str) -> DataFrame:
    return ST.settled_events(MP.documents(spark, root))


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How forecasts of settled events did against the market's prices, per model and days ahead."""
    parsed = D.parsed_discussions(spark, root)
    replies = read_table(spark, root, "forecast_replies").select("reply_id", "model")
    zones = read_table(spark, root, "stations").select(F.col("station_id").alias("station"), "time_zone")
    issued = BU.stamp_bulletins(parsed).join(zones, "station").select(
        "page_id", F.to_date(local_wall("issued_at_utc", F.col("time_zone"))).alias("_issued"))
    priced = (FP.priced(spark, root, parsed).join(replies, "reply_id").join(issued, "page_id")
              .withColumn("lead_days", F.date_diff("target_event_date", "_issued")))
    return ST.forecast_backtest(priced, settled(spark, root))


def market_calibration(spark: SparkSession, root: str) -> DataFrame:
    """How often contracts won at each price, and what buying them all would have earned."""
    events = materialized(settled(spark, root).drop("contracts", "markets"))
    prices = ST.collected_prices(events, read_table(spark, root, "market_events"), read_table(spark, root, "market_contracts"))
    return ST.market_calibration(prices, events, read_table(spark, root, "stations"))


def settlement_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each settled event's winner checked against the climate report, beside the official and sensor highs."""
    reports = ST.report_highs(materialized(CL.canonical_reports(D.reports(spark, root)).select("page_id", "station", "summary_date", "text")))
    high = lambda days, name: days.select("station_id", F.col("obs_date_local").alias("event_date"), F.col("high_f").alias(name))
    return ST.reconcile_settlements(settled(spark, root), read_table(spark, root, "stations"), reports,
                                    high(W.daily_range(spark, root), "official_high_f"), high(SP.daily_peak(spark, root), "sensor_high_f"))
