"""Settled events against plain-Python accounts of the same rows."""

import datetime as dt
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest

from thermocline.operators import settlements as ST
from thermocline.operators.alerts import alert_outcomes
from thermocline.plans import documents as D
from thermocline.plans import markets as MP
from thermocline.plans import sensors as SP
from thermocline.plans import settlements as SE
from thermocline.plans import weather as W


def winners(spark, root):
    """Winner and date of each event whose last collection is final."""
    latest = {}
    for r in MP.build_event_documents(spark, root).collect():
        if r.event_date and (r.event_ticker not in latest or r.collected_at_utc > latest[r.event_ticker].collected_at_utc):
            latest[r.event_ticker] = r
    return {k: r for k, r in latest.items() if r.all_markets_finalized and r.winning_market_ticker}


def zones(spark, root):
    return [r for r in spark.read.parquet(f"{root}/stations.parquet").collect()]


def table(spark, root, name):
    return spark.read.parquet(f"{root}/{name}.parquet").collect()


def test_backtest_by_hand(spark):
    # Made-up forecasts of one settled event, won by T1; the second has prices of zero and none.
    cols = "reply_id long, model string, lead_days int, event_ticker string, ticker string, probability_pct int, yes_fair_value_cents int, no_fair_value_cents int, bid_cents int, ask_cents int, mid_cents int, sort_pos int"
    priced = spark.createDataFrame([(1, "m", 1, "E", "T1", 70, 70, 30, 50, 60, 55, 1), (1, "m", 1, "E", "T2", 30, 30, 70, 40, 45, 42, 2),
                                    (2, "n", 0, "E", "T1", 50, 50, 50, None, None, None, 1), (2, "n", 0, "E", "T2", 50, 50, 50, None, 0, None, 2),
                                    (3, "m", 1, "OPEN", "T9", 100, 100, 0, 1, 2, 1, 1)], cols)
    settled = spark.createDataFrame([("E", "T1")], "event_ticker string, winning_market_ticker string")
    m, n = ST.forecast_backtest(priced, settled).orderBy("model").collect()
    # T1's yes at 60 pays 100; T2's no at 60 pays 100.
    assert (m.forecast_count, m.contract_count, m.trade_count, m.profit_cents) == (1, 2, 2, 80)
    assert m.model_brier == pytest.approx(0.09) and m.market_brier == pytest.approx((0.45**2 + 0.42**2) / 2)
    assert (n.forecast_count, n.contract_count, n.model_brier, n.market_brier, n.trade_count, n.profit_cents) == (1, 0, None, None, 1, 0)


def test_calibration_counts_each_price_once(spark, root_small):
    won = winners(spark, root_small)
    series = defaultdict(list)
    for r in zones(spark, root_small):
        series[r.series_ticker].append(ZoneInfo(r.time_zone))
    cents = lambda text: None if not text else round(float(text) * 100)
    prices = {}
    for r in table(spark, root_small, "market_contracts"):
        prices[r.ticker, r.collected_at_utc] = (r.event_ticker, r)
    for e in table(spark, root_small, "market_events"):
        for m in e.markets:
            prices[m.ticker, e.collected_at_utc] = (e.event_ticker, m)
    want = defaultdict(lambda: [0, 0, 0, 0])
    for (ticker, at), (event, m) in prices.items():
        bid, ask, last = cents(m.yes_bid_dollars), cents(m.yes_ask_dollars), cents(m.last_price_dollars)
        mid = round((bid + ask) / 2) if bid is not None and ask is not None else last
        for zone in series[won[event].series_ticker] if event in won and mid is not None else []:
            days = (won[event].event_date - dt.datetime.fromisoformat(at.replace("Z", "+00:00")).astimezone(zone).date()).days
            if days >= 0:
                w = want[days, m.strike_type, mid // 10 * 10]
                pay = 100 * (ticker == won[event].winning_market_ticker)
                for k, x in enumerate((1, pay, 0 if ask is None else pay - ask, 0 if bid is None else bid - pay)):
                    w[k] += x
    got = {(r.lead_days, r.strike_type, r.price_band_cents): [r.contract_count, round(r.won_pct * r.contract_count), r.yes_profit_cents, r.no_profit_cents]
           for r in SE.market_calibration(spark, root_small).collect()}
    assert got == dict(want) != {}


def test_reported_maximum(spark):
    # Made-up reports: a record mark, a missing value, no such line, and a second line that doesn't count.
    body = "X\nTEMPERATURE (F)\n YESTERDAY\n  {}\n  MAXIMUM 99 1\nPRECIPITATION (IN)\n MAXIMUM 5\n$$"
    day = dt.date(2025, 11, 3)
    reports = spark.createDataFrame([(1, "A", day, body.format("MAXIMUM  72R 230 PM")), (2, "B", day, body.format("MAXIMUM MM")), (3, "C", day, "X\nPRECIPITATION (IN)\nMAXIMUM 5\n$$")],
                                    "page_id long, station string, summary_date date, text string")
    assert {r.station_id: r.report_high_f for r in ST.report_highs(reports).collect()} == {"A": 72.0, "B": None}


def test_every_settlement_is_reconciled(spark, root_small):
    won = winners(spark, root_small)
    reports = {(r.station, r.summary_date): r.page_id for r in D.canonical_reports(spark, root_small).collect()}
    firsts = defaultdict(dict)
    for r in D.climate_values(spark, root_small).where("header = 'TEMPERATURE (F)' and token_pos < 2").collect():
        firsts[r.page_id].setdefault(r.line_no, {})[r.token_pos] = r
    def reported(page):
        lines = [t for _, t in sorted(firsts[page].items()) if t[0].token == "MAXIMUM"]
        return lines[0][1].value if lines and 1 in lines[0] else None
    official = {(r.station_id, r.obs_date_local): r.high_f for r in W.daily_range(spark, root_small).collect()}
    sensor = {(r.station_id, r.obs_date_local): r.high_f for r in SP.daily_peak(spark, root_small).collect()}
    want = {}
    for s in zones(spark, root_small):
        for k, e in won.items():
            if e.series_ticker == s.series_ticker:
                day = (s.station_id, e.event_date)
                want[s.station_id, k] = (e.winning_market_ticker, reported(reports.get(day)), official.get(day), sensor.get(day))
    rows = SE.settlement_reconciliation(spark, root_small).collect()
    assert {(r.station_id, r.event_ticker): (r.winning_market_ticker, r.report_high_f, r.official_high_f, r.sensor_high_f) for r in rows} == want != {}
    assert len(rows) == len(want) and any(r.report_agrees for r in rows)


def test_alert_outcomes(spark):
    day, at = dt.date(2025, 11, 3), lambda h: dt.datetime(2025, 11, 3, h)
    alerts = spark.createDataFrame([("A", day, "f1", 70, "first_alert"), ("A", day, "f2", 73, "new_high"), ("B", day, "f1", 50, "first_alert")],
                                   "station_id string, obs_date_local date, source_file string, sensor_high_f int, reason string")
    seen = spark.createDataFrame([("A", day, at(9), 20.0), ("A", day, at(10), 21.1), ("A", day, at(11), 22.0)], "station_id string, obs_date_local date, obs_ts timestamp, temp_c double")
    got = {(r.station_id, r.source_file): (r.final_official_high_f, r.confirmed, r.reached_at) for r in alert_outcomes(alerts, seen).collect()}
    assert got == {("A", "f1"): (72, True, at(10)), ("A", "f2"): (72, False, None), ("B", "f1"): (None, False, None)}
