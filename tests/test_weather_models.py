import pytest

from tests.oracle import assert_same, duck
from thermocline.plans import weather as W
from thermocline.plans import weather_sql as SQL

JOBS = [
    ("stage_observations", W.stage_observations, SQL.STAGE_OBSERVATIONS),
    ("dedupe_observations", W.dedupe_observations, SQL.DEDUPE_OBSERVATIONS),
    ("intraday_progression", W.intraday_progression, SQL.INTRADAY_PROGRESSION),
    ("hour_model", W.hour_model, SQL.HOUR_MODEL),
    ("recent_hour_model", W.recent_hour_model, SQL.RECENT_HOUR_MODEL),
    ("bucket_model", W.bucket_model, SQL.BUCKET_MODEL),
    ("recency_shift", W.recency_shift, SQL.RECENCY_SHIFT),
    ("blend_model", W.blend_model, SQL.BLEND_MODEL),
    ("market_weather_lookup_build", W.market_weather_lookup_build, SQL.MARKET_WEATHER_LOOKUP_BUILD),
    ("daily_range", W.daily_range, SQL.DAILY_RANGE),
    ("observation_context", W.observation_context, SQL.OBSERVATION_CONTEXT),
    ("route_envelopes", W.route_envelopes, SQL.ROUTE_ENVELOPES),
]


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_matches_reference_sql(spark, root_mid, name, job, sql):
    n = assert_same(job(spark, root_mid), duck(root_mid), sql)
    assert n > 0


def test_progression_laws(spark, root_mid):
    from pyspark.sql import functions as F
    p = W.intraday_progression(spark, root_mid)
    assert p.filter(F.col("remaining_delta_f") < 0).count() == 0
    last = p.groupBy("station_id", "obs_date_local").agg(F.max_by("remaining_delta_f", "obs_ts").alias("r"))
    assert last.filter(F.col("r") != 0).count() == 0


def test_dedupe_keys_unique_and_complete(spark, root_mid):
    d = W.dedupe_observations(spark, root_mid)
    s = W.stage_observations(spark, root_mid)
    assert d.count() == d.select("station_id", "obs_ts").distinct().count()
    assert s.select("station_id", "obs_ts").distinct().count() == d.count()


def test_approx_hour_model_within_rank_bounds(spark, root_mid):
    from pyspark.sql import functions as F
    prog = W.intraday_progression(spark, root_mid)
    approx = W.hour_model_approx(spark, root_mid)
    exact = W.hour_model(spark, root_mid)
    assert approx.count() == exact.count()
    vals = (prog.groupBy("station_id", "hour_local")
            .agg(F.sort_array(F.collect_list("remaining_delta_f")).alias("v")).collect())
    by_key = {(r.station_id, r.hour_local): r.v for r in vals}
    for r in approx.collect():
        v = by_key[(r.station_id, r.hour_local)]
        n = len(v)
        assert r.p25 <= r.median <= r.p75
        for q, got in ((0.25, r.p25), (0.5, r.median), (0.75, r.p75)):
            ok = [x for k, x in enumerate(v, 1) if abs(k - q * n) <= 0.01 * n + 1]
            assert any(abs(x - got) < 1e-9 for x in ok), (r, q)
