"""Projected highs against the contract lookup and the progression they come from."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from thermocline.functions.timeutil import iso_instant
from thermocline.operators import markets as MK
from thermocline.plans import weather as W


def test_projection_adds_the_lookup_row_of_now(spark, root_small):
    rows = W.current_market_projection(spark, root_small).collect()
    lookup = {(r.market_ticker, r.hour_local, r.temp_bucket): r for r in W.market_weather_lookup_build(spark, root_small).collect()}
    as_of = iso_instant(F.lit(W.DEFAULT_AS_OF))
    seen = {}
    for r in W.progression(spark, root_small, as_of).filter(F.col("obs_ts") <= as_of).orderBy("obs_ts").collect():
        seen[r.station_id, r.obs_date_local] = r
    assert {r.market_ticker for r in rows} >= {k[0] for k in lookup}
    assert len(rows) == len({r.market_ticker for r in rows})
    projected = 0
    for r in rows:
        now = seen.get((r.station_id, r.event_date))
        assert (r.obs_ts, r.running_max_f) == ((now.obs_ts, now.running_max_f) if now else (None, None))
        high = r.running_max_f
        bucket = None if high is None else "<60" if high < 60 else "60-69" if high < 70 else "70+"
        model = lookup.get((r.market_ticker, r.hour_local, bucket))
        want = [None] * 3 if model is None else [
            float(Decimal(str(high)) + Decimal(str(v))) for v in (model.p25, model.median, model.p75)]
        assert [r.projected_p25_f, r.projected_high_f, r.projected_p75_f] == want
        projected += model is not None
    assert projected


@pytest.mark.parametrize("kind,floor,cap,want", [
    ("less", None, 70.0, [True, False, False]), ("greater", 70.0, None, [False, False, True]),
    ("between", 69.0, 70.0, [True, True, False]), ("other", 1.0, 99.0, [None] * 3), ("less", 1.0, None, [None] * 3),
    ("between", 70.0, None, [None] * 3)])
def test_strikes(spark, kind, floor, cap, want):
    df = spark.createDataFrame([(t, (kind, floor, cap)) for t in (69, 70, 71)],
                               "t int, m struct<strike_type string, floor_strike double, cap_strike double>")
    assert [r[0] for r in df.orderBy("t").select(MK.fits_strikes(F.col("t"), F.col("m"))).collect()] == want
