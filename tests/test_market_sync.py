"""The closed-form sync store against a run-by-run simulation of the daily job."""

from collections import defaultdict

from pyspark.sql import functions as F

from thermocline.operators import markets as MK
from thermocline.plans import markets as MP


def simulate(docs):
    """Replay the daily sync one run at a time with an explicit store."""
    runs = defaultdict(list)
    for d in docs:
        runs[d["run_date"]].append(d)
    store = {}
    for run in sorted(runs):
        by_series = defaultdict(dict)
        for ticker, doc in store.items():
            by_series[doc["series_ticker"]][doc["event_date"]] = doc
        writes = {}
        for d in sorted(runs[run], key=lambda x: x["collected_at_utc"]):
            stored = by_series.get(d["series_ticker"], {})
            if not stored:
                ok = True
            else:
                latest = max(stored)
                fins = [dt for dt, doc in stored.items() if doc["all_markets_finalized"]]
                frontier = {dt for dt in stored if not fins or dt > max(fins)}
                ok = d["event_date"] > latest or d["event_date"] in frontier
            if ok:
                writes[d["event_ticker"]] = d
        store.update(writes)
    return store


def test_sync_matches_simulation(spark, root_mid):
    docs = MP.documents(spark, root_mid).filter(F.col("event_date").isNotNull())
    rows = [r.asDict() for r in docs.withColumn("run_date", F.to_date("collected_ts"))
            .select("series_ticker", "event_ticker", "event_date", "collected_at_utc",
                    "all_markets_finalized", "run_date").collect()]
    want = {t: d["collected_at_utc"] for t, d in simulate(rows).items()}
    got = {r.event_ticker: r.collected_at_utc
           for r in MP.market_metadata_sync(spark, root_mid).collect()}
    assert got == want


def test_sync_small_case(spark):
    # Made-up collections: series S, dates 20-23; the 21st finalizes on day 2.
    rows = [
        ("S", "S-25OCT20", "2025-10-20T10:00:00Z", "active"),
        ("S", "S-25OCT21", "2025-10-20T10:00:00Z", "active"),
        ("S", "S-25OCT21", "2025-10-21T10:00:00Z", "finalized"),
        ("S", "S-25OCT20", "2025-10-22T10:00:00Z", "finalized"),
        ("S", "S-25OCT22", "2025-10-22T10:00:00Z", "active"),
        ("S", "S-25OCT19", "2025-10-22T11:00:00Z", "active"),
    ]
    from thermocline.schemas import MARKET_CONTRACTS, MARKET_EVENTS
    ev = spark.createDataFrame(
        [(c, s, t, None, None, None, None, None, None, "open", None, None, None, None,
          [{"ticker": t + "-B1", "status": st}]) for s, t, c, st in rows], MARKET_EVENTS)
    docs = MK.build_event_documents(ev, spark.createDataFrame([], MARKET_CONTRACTS))
    got = {r.event_ticker: r.collected_at_utc for r in MP.sync_store(docs).collect()}
    # 20th stays at its first version: the 21st finalized first, freezing it; the 19th is an old gap.
    assert got == {"S-25OCT20": "2025-10-20T10:00:00Z", "S-25OCT21": "2025-10-21T10:00:00Z",
                   "S-25OCT22": "2025-10-22T10:00:00Z"}


def test_daily_runs_build_the_same_store(spark, root_small, scratch):
    from thermocline.plans import ingest
    docs = MP.documents(spark, root_small)
    days = sorted(r[0] for r in docs.select(F.to_date("collected_ts")).distinct().collect() if r[0] is not None)
    store = f"{scratch}/store"
    for d in days:
        ingest.run_metadata_sync(spark, root_small, store, d.isoformat())
    again = ingest.run_metadata_sync(spark, root_small, store, days[-1].isoformat()).count()
    got = {r.event_ticker: r.collected_at_utc for r in spark.read.parquet(store).collect()}
    want = {r.event_ticker: r.collected_at_utc for r in MP.market_metadata_sync(spark, root_small).collect()}
    assert got == want and again >= 0
    rejected = spark.read.parquet(f"{store}_rejected")
    assert rejected.count() == docs.filter(F.col("event_date").isNull()).count()
