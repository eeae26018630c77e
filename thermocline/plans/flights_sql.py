"""Reference SQL (DuckDB dialect) for the departures jobs."""

from thermocline.plans.weather_sql import OBSERVATION_CONTEXT

_SILVER = """
WITH f AS (SELECT unnest(data) AS f FROM departure_batches),
silver AS (
  SELECT f.flight_date, f.flight_status,
         f.departure.airport AS dep_airport, f.departure.timezone AS dep_timezone, f.departure.iata AS dep_iata,
         f.departure.icao AS dep_icao, f.departure.terminal AS dep_terminal, f.departure.gate AS dep_gate,
         f.departure.delay AS dep_delay,
         CAST(try_cast(f.departure.scheduled AS TIMESTAMPTZ) AS TIMESTAMP) AS dep_scheduled_utc,
         CAST(try_cast(f.departure.estimated AS TIMESTAMPTZ) AS TIMESTAMP) AS dep_estimated_utc,
         CAST(try_cast(f.departure.actual AS TIMESTAMPTZ) AS TIMESTAMP) AS dep_actual_utc,
         f.arrival.airport AS arr_airport, f.arrival.timezone AS arr_timezone, f.arrival.iata AS arr_iata,
         f.arrival.icao AS arr_icao, f.arrival.terminal AS arr_terminal, f.arrival.gate AS arr_gate,
         f.arrival.delay AS arr_delay,
         CAST(try_cast(f.arrival.scheduled AS TIMESTAMPTZ) AS TIMESTAMP) AS arr_scheduled_utc,
         CAST(try_cast(f.arrival.estimated AS TIMESTAMPTZ) AS TIMESTAMP) AS arr_estimated_utc,
         CAST(try_cast(f.arrival.actual AS TIMESTAMPTZ) AS TIMESTAMP) AS arr_actual_utc,
         f.airline.name AS airline_name, f.airline.iata AS airline_iata, f.airline.icao AS airline_icao,
         f.flight.number AS flight_number, f.flight.iata AS flight_iata, f.flight.icao AS flight_icao,
         f.aircraft.registration AS aircraft_registration, f.aircraft.iata AS aircraft_iata,
         f.aircraft.icao AS aircraft_icao, f.aircraft.icao24 AS aircraft_icao24,
         TIMESTAMP '2025-11-20 01:00:00' AS silver_loaded_at
  FROM f
)"""

DEPARTURES_SILVER_BUILD = _SILVER + """
SELECT * FROM silver"""

DEPARTURES_GOLD_BUILD = _SILVER + """
SELECT try_cast(flight_date AS DATE) AS flight_date, CAST(hour(dep_scheduled_utc) AS INTEGER) AS dep_hour_utc,
       airline_name, dep_iata, arr_iata, count(*) AS scheduled_departure_count,
       avg(dep_delay) AS avg_dep_delay_minutes, max(dep_delay) AS max_dep_delay_minutes
FROM silver GROUP BY ALL"""

DEPARTURE_WEATHER_DELAYS = f"""
WITH departures AS (
  SELECT DISTINCT * EXCLUDE (airline_name, airline_iata, airline_icao, flight_number, flight_iata, flight_icao)
  FROM ({DEPARTURES_SILVER_BUILD})),
placed AS (
  SELECT s.station_id, row_number() OVER () AS id, d.*
  FROM departures d JOIN (SELECT DISTINCT station_id, iata FROM stations) s ON s.iata = d.dep_iata),
weather AS (
  SELECT p.id, arg_max(struct_pack(cat := o.flt_cat), o.obs_ts).cat AS flt_cat
  FROM placed p JOIN ({OBSERVATION_CONTEXT}) o ON o.station_id = p.station_id
   AND o.obs_ts BETWEEN p.dep_scheduled_utc - INTERVAL 2 HOUR AND p.dep_scheduled_utc
  GROUP BY p.id)
SELECT station_id, flt_cat, count(*) AS departure_count,
       count(*) FILTER (lower(flight_status) = 'cancelled') AS cancelled_count, count(dep_delay) AS delay_count,
       avg(dep_delay) AS avg_dep_delay_minutes, max(dep_delay)::BIGINT AS max_dep_delay_minutes
FROM placed LEFT JOIN weather USING (id) GROUP BY station_id, flt_cat
"""
