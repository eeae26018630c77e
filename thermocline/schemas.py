"""Declared schemas of the raw tables.

Every reader and every stream uses these instead of inferring, so a file
with a missing or extra field lands with the same columns, and streaming
sources (which need a schema up front) share the batch definitions.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STATIONS = _struct(
    ("station_id", S), ("name", S), ("iata", S), ("icao", S), ("time_zone", S),
    ("latitude", D), ("longitude", D), ("elevation_m", I), ("series_ticker", S),
    ("office", S), ("sensor_aliases", T.ArrayType(S)),
)

SENSOR_READINGS = _struct(
    ("source_file", S), ("stationId", S), ("observationTime", L), ("temperature", D),
    ("units", S), ("scale_factor", D), ("add_offset", D),
)

# One record of an envelope: METAR fields, TAF fields, the other kind NULL.
OBS_RECORD = _struct(
    ("icaoId", S), ("reportTime", S), ("obsTime", L), ("temp", D), ("dewp", D),
    ("wdir", S), ("wspd", I), ("fltCat", S), ("rawOb", S), ("issueTime", S),
    ("validTimeFrom", L), ("validTimeTo", L), ("rawTAF", S),
)

OBS_ENVELOPES = _struct(
    ("file_path", S), ("ingest_ts_utc", S), ("source", S), ("product", S), ("station", S),
    ("request_url", S), ("new_record_count", I), ("records", T.ArrayType(OBS_RECORD)),
)

CONTRACT_FIELDS = [
    ("floor_strike", D), ("cap_strike", D), ("ticker", S), ("event_ticker", S), ("status", S),
    ("result", S), ("title", S), ("subtitle", S), ("yes_sub_title", S), ("no_sub_title", S),
    ("strike_type", S), ("functional_strike", S), ("custom_strike", S), ("open_time", S),
    ("close_time", S), ("expiration_time", S), ("latest_expiration_time", S),
    ("settlement_ts", S), ("settlement_value_dollars", S), ("yes_bid_dollars", S),
    ("yes_ask_dollars", S), ("no_bid_dollars", S), ("no_ask_dollars", S),
    ("last_price_dollars", S), ("volume_fp", S), ("open_interest_fp", S),
]
CONTRACT = _struct(*CONTRACT_FIELDS)
CONTRACT_NAMES = [n for n, _ in CONTRACT_FIELDS]

MARKET_EVENTS = _struct(
    ("collected_at_utc", S), ("series_ticker", S), ("event_ticker", S), ("title", S),
    ("sub_title", S), ("category", S), ("mutually_exclusive", B), ("strike_date", S),
    ("strike_period", S), ("status", S), ("open_time", S), ("close_time", S),
    ("settlement_status", S), ("settlement_sources", S), ("markets", T.ArrayType(CONTRACT)),
)

MARKET_CONTRACTS = _struct(("collected_at_utc", S), *CONTRACT_FIELDS)

BULLETIN_PAGES = _struct(
    ("page_id", L), ("product", S), ("station", S), ("office", S), ("source_url", S),
    ("version", I), ("fetched_at", TS), ("html", S),
)

FORECAST_REPLIES = _struct(
    ("reply_id", L), ("page_id", L), ("model", S), ("requested_at", TS), ("reply_text", S),
)

_ENDPOINT = _struct(
    ("airport", S), ("timezone", S), ("iata", S), ("icao", S), ("terminal", S), ("gate", S),
    ("delay", L), ("scheduled", S), ("estimated", S), ("actual", S),
)
FLIGHT = _struct(
    ("flight_date", S), ("flight_status", S), ("departure", _ENDPOINT), ("arrival", _ENDPOINT),
    ("airline", _struct(("name", S), ("iata", S), ("icao", S))),
    ("flight", _struct(("number", S), ("iata", S), ("icao", S))),
    ("aircraft", _struct(("registration", S), ("iata", S), ("icao", S), ("icao24", S))),
)
DEPARTURE_BATCHES = _struct(
    ("batch_id", L), ("fetched_at", TS), ("airport_iata", S), ("data", T.ArrayType(FLIGHT)),
)

HOST_METRICS = _struct(
    ("host", S), ("ts", TS), ("cpu_percent", D), ("memory_percent", D), ("disk_percent", D),
)

# The model's reply, as parsed from its JSON text.
FORECAST_REPLY = _struct(
    ("target_event_date", S), ("estimated_max_temp_f", S),
    ("estimated_range_f", _struct(("low", S), ("high", S))),
    ("physical_reasoning", S),
    ("markets", T.ArrayType(_struct(("ticker", S), ("probability_pct", S),
                                    ("yes_fair_value_cents", S)))),
)

TABLES: dict[str, T.StructType] = {
    "stations": STATIONS,
    "sensor_readings": SENSOR_READINGS,
    "obs_envelopes": OBS_ENVELOPES,
    "market_events": MARKET_EVENTS,
    "market_contracts": MARKET_CONTRACTS,
    "bulletin_pages": BULLETIN_PAGES,
    "forecast_replies": FORECAST_REPLIES,
    "departure_batches": DEPARTURE_BATCHES,
    "host_metrics": HOST_METRICS,
}
