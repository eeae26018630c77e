"""The accuracy report against a model rebuilt from scratch for every midnight, in plain Python."""

import datetime as dt
import math
from collections import defaultdict
from fractions import Fraction
from zoneinfo import ZoneInfo

from thermocline.plans import weather as W


def half_away(x: Fraction) -> int:
    return int(math.copysign(math.floor(abs(x) + Fraction(1, 2)), x))


def rises(rows):
    """(date, hour, bucket, remaining rise in hundredths of °F) of each distinct observation."""
    best = {}
    for r in rows:
        if r.obs_ts not in best or (r.file_path, r.record_pos) > (best[r.obs_ts].file_path, best[r.obs_ts].record_pos):
            best[r.obs_ts] = r
    days = defaultdict(list)
    for ts in sorted(best):
        days[best[ts].obs_date_local].append(best[ts])
    for day, seen in days.items():
        final, high = max(Fraction(str(r.temp_c)) for r in seen), None
        for r in seen:
            high = max(Fraction(str(r.temp_c)), high if high is not None else Fraction(-1000))
            running = half_away((high * 9 / 5 + 32) * 100)
            yield day, r.obs_time_local.hour, (running >= 6000) + (running >= 7000), half_away((final - high) * 180)


def statistics(values):
    v = sorted(values)

    def quantile(q):
        at = q * (len(v) - 1)
        low = math.floor(at)
        return half_away(v[low] + (at - low) * (v[min(low + 1, len(v) - 1)] - v[low]))
    return [quantile(Fraction(k, 4)) for k in (1, 2, 3)]


def model(rows):
    whole, recent, buckets = defaultdict(list), defaultdict(list), defaultdict(list)
    found = list(rises(rows))
    last = max((d for d, *_ in found), default=None)
    for day, hour, bucket, rise in found:
        whole[hour].append(rise)
        buckets[hour, bucket].append(rise)
        if day >= last - dt.timedelta(days=7):
            recent[hour].append(rise)
    out = {}
    for (hour, bucket), values in buckets.items():
        if len(values) >= 10:
            base = statistics(whole[hour])
            now = statistics(recent[hour]) if len(recent[hour]) >= 5 else base
            out[hour, bucket] = [half_away(s + Fraction(3, 10) * (n - b)) for s, n, b in zip(statistics(values), now, base)]
    return out


def test_accuracy_equals_a_model_rebuilt_each_midnight(spark, root_small):
    got = {(r.station_id, r.hour_local): tuple(r)[2:] for r in W.lookup_accuracy(spark, root_small).collect()}
    stations = defaultdict(list)
    for r in W.staged(spark, root_small).collect():
        stations[r.station_id].append(r)
    want = {}
    for station, rows in stations.items():
        zone = ZoneInfo(rows[0].time_zone)
        hours, by_day = defaultdict(list), defaultdict(list)
        for day, hour, bucket, rise in rises(rows):
            by_day[day].append((hour, bucket, rise))
        for day, seen in by_day.items():
            midnight = dt.datetime.combine(day, dt.time(), zone).astimezone(dt.timezone.utc).replace(tzinfo=None)
            known = model([r for r in rows if r.obs_ts < midnight
                           and (r.source == "bootstrap" or (r.ingest_ts is not None and r.ingest_ts <= midnight))])
            for hour, bucket, rise in seen:
                hours[hour].append((known.get((hour, bucket)), rise))
        for hour, pairs in hours.items():
            made = [(m, rise) for m, rise in pairs if m]
            errors = [m[1] - rise for m, rise in made]
            mean = [half_away(Fraction(sum(e), len(made))) / 100 if made else None for e in (errors, [abs(e) for e in errors])]
            want[station, hour] = (len(pairs), len(made), *mean, sum(m[0] <= rise <= m[2] for m, rise in made))
    assert any(w[1] for w in want.values())
    assert got == want
