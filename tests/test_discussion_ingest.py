from pyspark.sql import functions as F

from thermocline.plans import documents as D
from thermocline.schemas import BULLETIN_PAGES
from thermocline.streaming.discussions import run_discussion_ingest


def test_statuses_follow_issue_time_changes(spark, root_mid):
    rows = D.discussion_ingest(spark, root_mid).collect()
    by_station = {}
    for r in rows:
        by_station.setdefault(r.station, []).append(r)
    for recs in by_station.values():
        last = None
        for r in sorted(recs, key=lambda x: (x.fetched_at, x.page_id)):
            if r.reject_reason is not None:
                assert r.status == "rejected"
                continue
            assert r.status == ("stored" if last is None or r.issued_at_utc != last else "unchanged")
            last = r.issued_at_utc
    statuses = {r.status for r in rows}
    assert {"stored", "unchanged", "rejected"} <= statuses


def test_stream_equals_batch_across_restart(spark, root_small, scratch):
    pages = spark.read.schema(BULLETIN_PAGES).parquet(f"{root_small}/bulletin_pages.parquet")
    times = sorted(r[0] for r in pages.select("fetched_at").distinct().collect())
    cut = times[len(times) // 2]
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    for chunk in (pages.filter(F.col("fetched_at") <= cut), pages.filter(F.col("fetched_at") > cut)):
        # Pages land in two deliveries; the second run restarts from the checkpoint.
        chunk.coalesce(1).write.mode("append").parquet(src)
        streamed = run_discussion_ingest(spark, src, out, ckpt)
    got = sorted((r.page_id, r.status) for r in streamed.collect())
    want = sorted((r.page_id, r.status) for r in D.discussion_ingest(spark, root_small).collect())
    assert got == want and got
    stored = spark.read.parquet(f"{out}/bulletins")
    assert stored.count() == sum(1 for _, s in want if s == "stored")
