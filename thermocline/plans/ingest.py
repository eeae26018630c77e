"""Fetch and store jobs over a data root: event listings, price histories and the event store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.functions.timeutil import iso_instant
from thermocline.operators import markets as MK
from thermocline.plans import markets as MP
from thermocline.session import use_utc, work_dir
from thermocline.sources import fetch as FE
from thermocline.sources.lake import catalog_partitions as catalog
from thermocline.sources.sinks import insert_if_absent, read_if_exists, upsert_partitions
from thermocline.sources.tables import read_table

EVENTS_PER_PAGE = 200
CANDLES_PER_PAGE = 100


def _paged(items: str, size: int) -> F.Column:
    """Split array column ``items`` into JSON page bodies of ``size`` items."""
    n = F.size(items)
    starts = F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)), F.lit(size))
    return F.transform(starts, lambda s: F.to_json(F.struct(F.slice(items, s + 1, size).alias("items"))))


def listing_requests(events: DataFrame) -> DataFrame:
    """One listing request per series and collection day, with its recorded pages."""
    day = F.to_date(iso_instant("collected_at_utc"))
    grouped = (events.withColumn("_day", day).groupBy("series_ticker", "_day")
               .agg(F.sort_array(F.collect_list(F.to_json(F.struct(*events.columns)))).alias("_items")))
    return grouped.select(
        F.concat_ws("/", "series_ticker", F.col("_day").cast("string")).alias("request_id"),
        "series_ticker", F.col("_day").alias("collected_date"), _paged("_items", EVENTS_PER_PAGE).alias("recorded"))


def fetch_requests(spark: SparkSession, root: str) -> DataFrame:
    """Replay every series-day event listing through the fetch job (recorded responses)."""
    use_utc(spark)
    requests = listing_requests(read_table(spark, root, "market_events"))
    return FE.fetch_requests(requests, FE.RecordedTransport(), partitions=spark.sparkContext.defaultParallelism,
                             pause=0.0)


def candle_requests_with_history(spark: SparkSession, root: str, run_date: str = MP.DEFAULT_RUN_DATE) -> DataFrame:
    """Planned one-minute price-history requests, each with the quotes recorded inside its window."""
    plan = MP.candle_request_plan(spark, root, run_date)
    quotes = MK.price_contracts(read_table(spark, root, "market_events")).select(
        "ticker", F.unix_seconds(iso_instant("collected_at_utc")).alias("ts"),
        "bid_cents", "ask_cents", "last_cents")
    inside = (F.col("ticker") == F.col("market_ticker")) & F.col("ts").between(F.col("start_ts"), F.col("end_ts"))
    j = plan.join(quotes, inside, "left")
    item = F.to_json(F.struct("ts", "bid_cents", "ask_cents", "last_cents"))
    grouped = j.groupBy(*plan.columns).agg(
        F.sort_array(F.collect_list(F.when(F.col("ts").isNotNull(), item))).alias("_items"))
    return grouped.select(*plan.columns, F.col("market_ticker").alias("request_id"),
                          _paged("_items", CANDLES_PER_PAGE).alias("recorded"))


def candle_fetch(spark: SparkSession, root: str, run_date: str = MP.DEFAULT_RUN_DATE) -> DataFrame:
    """Fetch each planned request page by page; one row per page with its raw body."""
    req = candle_requests_with_history(spark, root, run_date)
    got = FE.fetch_requests(req, FE.RecordedTransport(), partitions=spark.sparkContext.defaultParallelism,
                            pause=0.0)
    return got.join(req.select("request_id", "event_date", "market_ticker", "output_name"), "request_id")


def store_candles(fetched: DataFrame, path: str) -> None:
    """Store raw responses under event date and output name, replacing only those keys."""
    upsert_partitions(fetched.select("event_date", "output_name", "page", "status", "body"), path,
                      ["event_date", "output_name"])


def store_event_documents(documents: DataFrame, path: str) -> None:
    """Upsert event documents by series and event date, replacing only the dates written."""
    upsert_partitions(documents, path, ["series_ticker", "event_date"])


def catalog_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Sync the event store into a fresh folder, then inventory it by series and stored date."""
    store = work_dir(spark, "event-store")
    store_event_documents(MP.market_metadata_sync(spark, root), store)
    return catalog(spark, store)


def run_metadata_sync(spark: SparkSession, root: str, store: str, run_date: str) -> DataFrame:
    """One daily sync run: write the run's collections that may still change, return what it wrote.

    Reads the collections made on ``run_date`` (UTC) and the current store.
    Per series a collection is written when the store holds nothing for the
    series, when its date is after the latest stored date, or when its date is
    in the store's refresh frontier; within the run the later collection
    wins. Written documents replace only their own ``(series, event date)``
    partitions, so rerunning a run writes the same partitions again and
    changes nothing. Collections whose ticker has no valid date are recorded
    once in ``store_rejected``.
    """
    docs = MP.documents(spark, root).withColumn("run_date", F.to_date("collected_ts"))
    run = docs.filter(F.col("run_date") == F.lit(run_date).cast("date"))
    rejected = run.filter(F.col("event_date").isNull()).select(
        "series_ticker", "event_ticker", "collected_at_utc", F.lit("unparsable_date").alias("reject_reason"))
    insert_if_absent(rejected, f"{store.rstrip('/')}_rejected", ["event_ticker", "collected_at_utc"])
    run = MK.latest_documents(run.filter(F.col("event_date").isNotNull()))
    cols = [*MK.DOCUMENT_COLUMNS, "collected_ts", "contracts"]
    stored = read_if_exists(spark, store)
    if stored is None:
        written = run
    else:
        latest = stored.groupBy("series_ticker").agg(F.max("event_date").alias("_latest"))
        frontier = MK.refresh_frontier(stored).withColumn("_refresh", F.lit(True))
        j = (run.join(latest, "series_ticker", "left")
             .join(frontier, ["series_ticker", "event_date"], "left"))
        written = j.filter(F.col("_latest").isNull() | (F.col("event_date") > F.col("_latest"))
                           | F.col("_refresh").isNotNull())
    written = written.select(*cols)
    staging = work_dir(spark, "metadata-run")
    written.write.parquet(staging)
    out = spark.read.parquet(staging)
    upsert_partitions(out, store, ["series_ticker", "event_date"])
    return out
