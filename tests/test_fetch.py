"""Fetch job with made-up transports: paging, rate-limit retries and isolated failures."""

from thermocline.plans import ingest
from thermocline.sources import fetch as FE


class Flaky:
    """Two pages per request; the first call of each page is rate limited; request 'bad' raises."""

    def __init__(self):
        self.calls = {}

    def __call__(self, request, cursor):
        if request["request_id"] == "bad":
            raise ConnectionError("boom")
        key = (request["request_id"], cursor)
        self.calls[key] = self.calls.get(key, 0) + 1
        if self.calls[key] == 1:
            return FE.Response(429, None)
        return FE.Response(200, f"{request['request_id']}:{cursor}", None if cursor == 1 else 1)


def test_paging_retries_and_failures(spark):
    reqs = spark.createDataFrame([("a",), ("b",), ("bad",)], "request_id string")
    rows = FE.fetch_requests(reqs, Flaky(), partitions=2, pause=0.0).collect()
    by = {(r.request_id, r.page): r for r in rows}
    assert by[("a", 0)].body == "a:None" and by[("a", 1)].body == "a:1" and by[("a", 1)].attempts == 2
    assert by[("bad", 0)].error.startswith("ConnectionError") and by[("b", 1)].status == 200


def test_waits_between_calls_and_after_rate_limits():
    import pandas as pd
    waits = []
    run = FE._runner(Flaky(), max_attempts=4, backoff=2.0, pause=0.25, sleep=waits.append)
    out = pd.concat(run(iter([pd.DataFrame({"request_id": ["a"]})])))
    assert list(out["page"]) == [0, 1]
    assert waits.count(2.0) == 2 and 0.25 in waits


def test_recorded_listing_replays_every_collection(spark, root_small):
    import json
    got = ingest.fetch_requests(spark, root_small).collect()
    assert all(r.status == 200 for r in got)
    n = sum(len(json.loads(r.body)["items"]) for r in got)
    assert n == spark.read.parquet(f"{root_small}/market_events.parquet").count()


def test_catalog_lists_stored_dates(spark, root_small):
    cat = ingest.catalog_partitions(spark, root_small)
    latest = {r.series_ticker: r.latest_stored_date for r in cat.select("series_ticker", "latest_stored_date")
              .distinct().collect()}
    from thermocline.plans import markets as MP
    want = {r.series_ticker: r.m for r in MP.market_metadata_sync(spark, root_small)
            .groupBy("series_ticker").agg({"event_date": "max"}).withColumnRenamed("max(event_date)", "m").collect()}
    assert latest == want


def test_candle_fetch_pages_within_bounds(spark, root_small):
    got = ingest.candle_fetch(spark, root_small).collect()
    assert got and all(r.status == 200 or r.error for r in got)
