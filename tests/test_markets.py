import pytest

from tests.oracle import assert_same, duck
from thermocline.plans import markets as MP
from thermocline.plans import markets_sql as SQL

JOBS = [
    ("date_events", MP.date_events, SQL.DATE_EVENTS),
    ("attach_markets", MP.attach_markets, SQL.ATTACH_MARKETS),
    ("build_event_documents", MP.build_event_documents, SQL.BUILD_EVENT_DOCUMENTS),
    ("refresh_frontier", MP.refresh_frontier, SQL.REFRESH_FRONTIER),
    ("select_incremental_work", MP.select_incremental_work, SQL.SELECT_INCREMENTAL_WORK),
    ("current_contracts", MP.current_contracts, SQL.CURRENT_CONTRACTS),
    ("price_contracts", MP.price_contracts, SQL.PRICE_CONTRACTS),
    ("candle_request_plan", MP.candle_request_plan, SQL.CANDLE_REQUEST_PLAN),
]


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_matches_reference_sql(spark, root_mid, name, job, sql):
    assert assert_same(job(spark, root_mid), duck(root_mid), sql) > 0


def test_candle_bounds_follow_clock_changes(spark):
    import datetime as dt

    from thermocline.operators import markets as MK
    from thermocline.schemas import MARKET_CONTRACTS, MARKET_EVENTS, STATIONS
    # Made-up series with one contract per event on the two clock-change days.
    ev = spark.createDataFrame(
        [("2026-03-01T00:00:00Z", "S", t, None, None, None, None, None, None, "open", None, None, None, None,
          [{"ticker": f"{t}-B70", "status": "active"}]) for t in ("S-26MAR08", "S-26NOV01")], MARKET_EVENTS)
    st = spark.createDataFrame([("QAAA", "x", "AAA", "QAAA", "America/Los_Angeles", None, None, None, "S", "O", [])],
                               STATIONS)
    docs = MK.build_event_documents(ev, spark.createDataFrame([], MARKET_CONTRACTS))
    work = spark.createDataFrame([("S", dt.date(2026, 3, 8)), ("S", dt.date(2026, 11, 1))],
                                 "series_ticker string, event_date date")
    got = {r.event_date: (r.end_ts - r.start_ts, r.output_name) for r in MK.candle_requests(docs, work, st).collect()}
    assert got == {dt.date(2026, 3, 8): (82799, "B70.json"), dt.date(2026, 11, 1): (89999, "B70.json")}
