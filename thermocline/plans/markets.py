"""Contract-event jobs over a data root: documents, frontier, incremental work, prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermocline.functions.timeutil import iso_instant
from thermocline.operators import markets as MK
from thermocline.session import use_utc
from thermocline.sources.tables import read_table

DEFAULT_AS_OF = "2025-11-18T20:00:00Z"
DEFAULT_RUN_DATE = "2025-11-10"


def documents(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return MK.build_event_documents(read_table(spark, root, "market_events"),
                                    read_table(spark, root, "market_contracts"))


def date_events(spark: SparkSession, root: str) -> DataFrame:
    return MK.date_events(read_table(spark, root, "market_events"))


def attach_markets(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return MK.attach_markets(read_table(spark, root, "market_events"),
                             read_table(spark, root, "market_contracts")).select(
        "event_ticker", "collected_at_utc", "contract_source", "contract_count", "market_tickers")


def build_event_documents(spark: SparkSession, root: str) -> DataFrame:
    return documents(spark, root).select(*MK.DOCUMENT_COLUMNS)


def refresh_frontier(spark: SparkSession, root: str) -> DataFrame:
    return MK.refresh_frontier(MK.latest_documents(documents(spark, root)))


def _run_day(docs: DataFrame) -> DataFrame:
    return docs.withColumn("run_date", F.to_date("collected_ts"))


def incremental_work(docs: DataFrame, run_date: str) -> DataFrame:
    d = _run_day(docs.filter(F.col("event_date").isNotNull()))
    run = F.lit(run_date).cast("date")
    available = d.filter(F.col("run_date") == run).select("series_ticker", "event_date")
    stored = MK.latest_documents(d.filter(F.col("run_date") < run))
    return MK.select_incremental_work(available, stored)


def select_incremental_work(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return incremental_work(documents(spark, root), run_date)


def current_contracts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    cols = ["series_ticker", "event_date", "event_ticker", "title", "sub_title", "category",
            "mutually_exclusive", "status", "winning_market_ticker", "winning_market_subtitle",
            "collected_at_utc", "market_ticker", "market_event_ticker", "market_subtitle",
            "yes_sub_title", "strike_type", "floor_strike", "cap_strike", "market_status",
            "market_result"]
    return MK.current_contracts(documents(spark, root), read_table(spark, root, "stations"),
                                iso_instant(F.lit(as_of))).select(*cols)


def price_contracts(spark: SparkSession, root: str) -> DataFrame:
    return MK.price_contracts(read_table(spark, root, "market_events"))


def candle_request_plan(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    docs = documents(spark, root)
    return MK.candle_requests(docs, incremental_work(docs, run_date), read_table(spark, root, "stations"))


def sync_store(docs: DataFrame) -> DataFrame:
    """The document store after daily sync runs, one per event ticker.

    A run is a UTC date of collection. Per series a collection is written when
    the store is empty, when its date is after the latest stored date, or when
    its date is stored and after the newest finalized stored date (the refresh
    frontier). Those rules have a closed form over per-run summaries, so no
    run-by-run loop is needed:

    * the latest stored date before run R is the running maximum of event dates
      of earlier runs (every newer date gets written);
    * a date is stored from its first run iff that run was the series' first
      or the date was newer than everything before; a skipped gap never fills;
    * the newest finalized stored date before R is the running maximum, over
      earlier runs, of stored dates whose run-winning collection first became
      finalized in that run (once the frontier passes a date it freezes).

    Windows here are over one row per series and run, a small summary table.
    """
    d = _run_day(docs.filter(F.col("event_date").isNotNull()))
    key = ["series_ticker", "event_date"]
    # The collection that wins each (date, run): the latest collected.
    eff_w = Window.partitionBy(*key, "run_date").orderBy(F.col("collected_at_utc").desc())
    eff = d.withColumn("_rn", F.row_number().over(eff_w)).filter("_rn = 1").drop("_rn")

    runs = d.groupBy("series_ticker", "run_date").agg(F.max("event_date").alias("_run_max"))
    by_run = Window.partitionBy("series_ticker").orderBy("run_date")
    before = by_run.rowsBetween(Window.unboundedPreceding, -1)
    runs = (runs.withColumn("latest_before", F.max("_run_max").over(before))
                .withColumn("first_run", F.min("run_date").over(Window.partitionBy("series_ticker"))))

    dates = eff.groupBy(*key).agg(
        F.min("run_date").alias("r0"),
        F.min(F.when(F.col("all_markets_finalized"), F.col("run_date"))).alias("r_fin"))
    dates = (dates.join(runs.select("series_ticker", F.col("run_date").alias("r0"), "latest_before",
                                    "first_run"), ["series_ticker", "r0"])
             .withColumn("stored", (F.col("r0") == F.col("first_run"))
                         | (F.col("event_date") > F.col("latest_before")))
             .select(*key, "r0", "r_fin", "stored"))

    fin_events = (dates.filter(F.col("stored") & F.col("r_fin").isNotNull())
                  .groupBy("series_ticker", F.col("r_fin").alias("run_date"))
                  .agg(F.max("event_date").alias("_fin_max")))
    runs = (runs.join(fin_events, ["series_ticker", "run_date"], "left")
                .withColumn("fin_before", F.max("_fin_max").over(before)))

    c = (eff.join(runs.select("series_ticker", "run_date", "latest_before", "first_run", "fin_before"),
                  ["series_ticker", "run_date"])
            .join(dates, key))
    written = c.filter(
        (F.col("run_date") == F.col("first_run"))
        | (F.col("event_date") > F.col("latest_before"))
        | (F.col("stored") & (F.col("r0") < F.col("run_date"))
           & (F.col("fin_before").isNull() | (F.col("event_date") > F.col("fin_before")))))
    last_w = Window.partitionBy("event_ticker").orderBy(F.col("run_date").desc(),
                                                        F.col("collected_at_utc").desc())
    return written.withColumn("_rn", F.row_number().over(last_w)).filter("_rn = 1").drop("_rn")


def market_metadata_sync(spark: SparkSession, root: str) -> DataFrame:
    return sync_store(documents(spark, root)).select(*MK.DOCUMENT_COLUMNS)
