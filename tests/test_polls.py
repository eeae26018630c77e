"""Poll admission: worked case, a record-by-record replay, and stream equals batch across a restart."""

from pyspark.sql import Row
from pyspark.sql import functions as F

from thermocline.operators import polls as P
from thermocline.plans import polls as PP
from thermocline.schemas import OBS_ENVELOPES
from thermocline.streaming.polls import run_poll_ingest


def replay(rows):
    """The admission rules applied one poll at a time with an explicit mark."""
    by_station = {}
    for r in rows:
        by_station.setdefault(r["station"], []).append(r)
    out = set()
    for recs in by_station.values():
        polls = {}
        for r in recs:
            polls.setdefault((r["ingest_ts"], r["file_path"]), []).append(r)
        mark, ids = None, set()
        for key in sorted(polls):
            admitted = [r for r in polls[key] if mark is None or (
                r["record_ts"] is not None and (r["record_ts"] > mark or
                                                (r["record_ts"] == mark and r["record_id"] not in ids)))]
            out.update((r["file_path"], r["record_pos"]) for r in admitted)
            times = [r["record_ts"] for r in admitted if r["record_ts"] is not None]
            if times:
                new = max(times)
                new_ids = {r["record_id"] for r in admitted if r["record_ts"] == new}
                ids = ids | new_ids if new == mark else new_ids
                mark = new
    return out


def test_batch_matches_replay(spark, root_mid):
    env = spark.read.schema(OBS_ENVELOPES).parquet(f"{root_mid}/obs_envelopes.parquet")
    for product in ("metar", "taf"):
        recs = P.poll_records(env, product)
        want = replay([r.asDict() for r in recs.drop("rec").collect()])
        got = {(r.file_path, r.record_pos) for r in P.admit_new_records(recs).collect()}
        assert got == want and got


def test_worked_case(spark):
    # Made-up polls: mark at 10:00 with id A, then a poll carrying 09:00, 10:00 A, 10:00 B and 11:00.
    def rec(t, raw):
        return {"icaoId": "KSFO", "reportTime": t, "rawOb": raw, "obsTime": 0, "temp": 1.0}
    rows = [("p1", "2025-01-01T10:05:00Z", "obs", "METAR", "KSFO", None, 1, [rec("2025-01-01T10:00:00Z", "A")]),
            ("p2", "2025-01-01T11:05:00Z", "obs", "METAR", "KSFO", None, 4,
             [rec("2025-01-01T09:00:00Z", "X"), rec("2025-01-01T10:00:00Z", "A"),
              rec("2025-01-01T10:00:00Z", "B"), rec("2025-01-01T11:00:00Z", "C")])]
    env = spark.createDataFrame(rows, OBS_ENVELOPES)
    got = sorted((r.file_path, r.record_pos) for r in P.admit_new_records(P.poll_records(env, "metar")).collect())
    assert got == [("p1", 0), ("p2", 2), ("p2", 3)]


def test_stream_equals_batch_across_restart(spark, root_small, scratch):
    env = spark.read.schema(OBS_ENVELOPES).parquet(f"{root_small}/obs_envelopes.parquet")
    polls = env.filter(F.col("source") != "bootstrap")
    times = sorted(r[0] for r in polls.select("ingest_ts_utc").distinct().collect())
    cuts = [times[len(times) // 3], times[2 * len(times) // 3]]
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    chunks = [polls.filter(F.col("ingest_ts_utc") <= cuts[0]),
              polls.filter((F.col("ingest_ts_utc") > cuts[0]) & (F.col("ingest_ts_utc") <= cuts[1])),
              polls.filter(F.col("ingest_ts_utc") > cuts[1])]
    for chunk in chunks:
        # Each run lands one more chunk of polls and restarts from the same checkpoint.
        chunk.coalesce(1).write.mode("append").parquet(src)
        streamed = run_poll_ingest(spark, src, out, ckpt)
    got = sorted((r.file_path, r.record_pos) for r in streamed.collect())
    want = sorted((r.file_path, r.record_pos) for r in PP.metar_poll_ingest(spark, root_small).collect())
    assert got == want and got


def test_envelopes_hold_admitted_records_oldest_first(spark, root_small):
    env = spark.read.schema(OBS_ENVELOPES).parquet(f"{root_small}/obs_envelopes.parquet")
    admitted = P.admit_new_records(P.poll_records(env, "metar"))
    per_poll = {r.file_path: r["count"] for r in admitted.groupBy("file_path").count().collect()}
    landed = P.envelopes_of(admitted, "metar").collect()
    assert {r.poll_file: r.new_record_count for r in landed} == per_poll
    for r in landed:
        times = [x.reportTime for x in r.records]
        assert times == sorted(times)


def test_landed_envelopes_hold_what_polls_admit(spark, root_mid):
    landed = PP.landed_envelopes(spark, root_mid)
    said = landed.select("poll_file", F.explode("raw_texts").alias("raw")).collect()
    want = [(r.file_path, r.raw_ob) for r in PP.metar_poll_ingest(spark, root_mid).collect()] + [(r.file_path, r.raw_taf) for r in PP.taf_poll_ingest(spark, root_mid).collect()]
    assert sorted(map(str, said)) == sorted(str(Row(poll_file=f, raw=t)) for f, t in want) != []
    assert landed.where("new_record_count != size(raw_texts)").isEmpty() and landed.count() == landed.select("poll_file").distinct().count()
