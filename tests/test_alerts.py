import datetime as dt

from pyspark.sql import functions as F

from thermocline.operators.alerts import spike_alerts
from thermocline.plans import sensors as SP


def _rows(spark, triples):
    day = dt.date(2025, 11, 3)
    data = [("QSBY", day, f"mesonet/feed00/20251103_{i:02d}00.nc", h, c, o)
            for i, (h, c, o) in enumerate(triples)]
    return spark.createDataFrame(
        data, "station_id string, obs_date_local date, source_file string, sensor_high_f int, "
              "occurrence_count bigint, official_high_f int")


def test_worked_day(spark):
    triples = [(70, 1, 70), (71, 1, 70), (71, 1, 70), (71, 2, 71), (71, 3, 71), (73, 2, 71), (73, 3, 71)]
    got = spike_alerts(_rows(spark, triples)).orderBy("source_file").collect()
    assert [(r.sensor_high_f, r.occurrence_count, r.reason) for r in got] == [
        (71, 1, "first_alert"), (71, 2, "high_tied_again"), (73, 2, "new_high")]


def brute_force(rows):
    """The alert rules written out directly, one day at a time."""
    out = []
    by_day = {}
    for r in rows:
        by_day.setdefault((r.station_id, r.obs_date_local), []).append(r)
    for key, day in by_day.items():
        last = None
        for r in sorted(day, key=lambda x: x.source_file):
            repeat = (last is not None and r.sensor_high_f == last[0] and last[1] == 1
                      and r.occurrence_count >= 2)
            if r.sensor_high_f > r.official_high_f or repeat:
                reason = ("first_alert" if last is None else "new_high" if r.sensor_high_f > last[0]
                          else "high_tied_again" if repeat else None)
                if reason:
                    out.append((*key, r.source_file, reason))
                    last = (r.sensor_high_f, r.occurrence_count)
    return sorted(out)


def test_alerts_match_brute_force(spark, root_small):
    comparisons = SP.compare_daily_highs(spark, root_small)
    want = brute_force(comparisons.collect())
    got = sorted((r.station_id, r.obs_date_local, r.source_file, r.reason)
                 for r in SP.spike_alerts(spark, root_small).collect())
    assert got == want and len(got) > 0


def test_alerts_independent_of_partitioning(spark, root_small):
    comparisons = SP.compare_daily_highs(spark, root_small).repartition(7, F.rand(3))
    a = sorted(spike_alerts(comparisons).collect())
    b = sorted(spike_alerts(comparisons.coalesce(1)).collect())
    assert a == b
