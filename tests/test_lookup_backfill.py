import datetime as dt
import glob
from thermocline.plans import weather as W


def test_each_lookup_is_exported_by_date(spark, root_small, scratch):
    out, columns = f"{scratch}/lookup", W.LOOKUP_COLUMNS
    order = lambda r: (r.market_ticker, r.hour_local, r.bucket_id)
    day = lambda df, d: sorted(tuple(r) for r in df.select(columns).where(f"event_date = '{d}'").collect())
    past = W.run_lookup_build(spark, root_small, out, W.lookup_backfill)
    dates = sorted({str(r.event_date) for r in past.select("event_date").distinct().collect()})
    before = {d: day(past, d) for d in dates}
    for job in (W.market_weather_lookup_approx, W.market_weather_lookup_build):
        # A run for one date replaces that date and leaves the others alone, however often it runs.
        for _ in range(2):
            stored = W.run_lookup_build(spark, root_small, out, job, as_of="2025-11-12T20:00:00Z")
        assert day(stored, "2025-11-12") == day(job(spark, root_small, as_of="2025-11-12T20:00:00Z"), "2025-11-12") != []
        assert all(day(stored, d) == before[d] for d in dates if d != "2025-11-12") and len(dates) > 5
    for folder in glob.glob(f"{out}/event_date=*"):
        rows = [r for f in sorted(glob.glob(f"{folder}/part-*")) for r in spark.read.parquet(f).collect()]
        assert rows == sorted(rows, key=order)
