"""Reference SQL (DuckDB dialect) for the contract-event jobs."""

AS_OF = "TIMESTAMPTZ '2025-11-18 20:00:00+00'"
RUN_DATE = "DATE '2025-11-10'"

_EVENT_DATE = ("try_strptime(regexp_extract({t}, '-(\\d{{2}}[A-Z]{{3}}\\d{{2}})$', 1), '%y%b%d')::DATE")
_TS = "try_strptime(collected_at_utc, '%Y-%m-%dT%H:%M:%SZ')"

_DOCS = f"""
WITH listing_time AS (
  SELECT event_ticker, max(collected_at_utc) AS m FROM market_contracts GROUP BY ALL
),
listing AS (
  SELECT c.event_ticker,
         list(struct_pack(ticker := c.ticker, status := c.status, result := c.result,
                          subtitle := c.subtitle, yes_sub_title := c.yes_sub_title,
                          strike_type := c.strike_type, floor_strike := c.floor_strike,
                          cap_strike := c.cap_strike, yes_bid_dollars := c.yes_bid_dollars,
                          yes_ask_dollars := c.yes_ask_dollars, last_price_dollars := c.last_price_dollars,
                          title := c.title, event_ticker := c.event_ticker)
              ORDER BY c.ticker) AS l
  FROM (SELECT DISTINCT * FROM market_contracts) c
  JOIN listing_time t ON t.event_ticker = c.event_ticker AND t.m = c.collected_at_utc
  GROUP BY ALL
),
att AS (
  SELECT e.*, {_EVENT_DATE.format(t='e.event_ticker')} AS event_date, {_TS} AS collected_ts,
         CASE WHEN len(e.markets) > 0 THEN 'nested' WHEN len(l.l) > 0 THEN 'listing' ELSE 'none' END AS contract_source,
         CASE WHEN len(e.markets) > 0 THEN
                list_transform(e.markets, lambda m: struct_pack(ticker := m.ticker, status := m.status, result := m.result,
                          subtitle := m.subtitle, yes_sub_title := m.yes_sub_title,
                          strike_type := m.strike_type, floor_strike := m.floor_strike,
                          cap_strike := m.cap_strike, yes_bid_dollars := m.yes_bid_dollars,
                          yes_ask_dollars := m.yes_ask_dollars, last_price_dollars := m.last_price_dollars,
                          title := m.title, event_ticker := m.event_ticker))
              WHEN len(l.l) > 0 THEN l.l ELSE [] END AS contracts
  FROM market_events e LEFT JOIN listing l ON l.event_ticker = e.event_ticker
),
docs AS (
  SELECT *, CAST(len(contracts) AS INTEGER) AS contract_count,
         list_transform(contracts, lambda c: c.ticker) AS market_tickers,
         len(contracts) > 0 AND list_bool_and(list_transform(contracts, lambda c: coalesce(lower(c.status) = 'finalized', false))) AS all_markets_finalized,
         list_filter(contracts, lambda c: coalesce(lower(c.result) = 'yes', false))[1] AS win
  FROM att
),
doc AS (
  SELECT *, win.ticker AS winning_market_ticker,
         CASE WHEN win IS NULL THEN NULL ELSE coalesce(nullif(win.subtitle, ''), win.yes_sub_title) END AS winning_market_subtitle
  FROM docs
),
latest_doc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_ticker ORDER BY collected_at_utc DESC) AS rn
    FROM doc WHERE event_date IS NOT NULL) WHERE rn = 1
)"""

_DOC_COLS = ("series_ticker, event_ticker, event_date, collected_at_utc, status, contract_count, "
             "market_tickers, all_markets_finalized, winning_market_ticker, winning_market_subtitle")

DATE_EVENTS = f"""
SELECT series_ticker, event_ticker, {_EVENT_DATE.format(t='event_ticker')} AS event_date,
       CASE WHEN {_EVENT_DATE.format(t='event_ticker')} IS NULL THEN 'unparsable_date' END AS reject_reason
FROM (SELECT DISTINCT series_ticker, event_ticker FROM market_events)"""

ATTACH_MARKETS = _DOCS + """
SELECT event_ticker, collected_at_utc, contract_source, CAST(len(contracts) AS INTEGER) AS contract_count,
       list_transform(contracts, lambda c: c.ticker) AS market_tickers
FROM att"""

BUILD_EVENT_DOCUMENTS = _DOCS + f"""
SELECT {_DOC_COLS} FROM doc"""

REFRESH_FRONTIER = _DOCS + """,
f AS (SELECT series_ticker, max(CASE WHEN all_markets_finalized THEN event_date END) AS fin
      FROM latest_doc GROUP BY ALL)
SELECT DISTINCT d.series_ticker, d.event_date FROM latest_doc d JOIN f USING (series_ticker)
WHERE f.fin IS NULL OR d.event_date > f.fin"""

_WORK = _DOCS + f""",
avail AS (
  SELECT DISTINCT series_ticker, event_date FROM doc
  WHERE event_date IS NOT NULL AND CAST(collected_ts AS DATE) = {RUN_DATE}
),
stored AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_ticker ORDER BY collected_at_utc DESC) AS rn
    FROM doc WHERE event_date IS NOT NULL AND CAST(collected_ts AS DATE) < {RUN_DATE}) WHERE rn = 1
),
latest AS (SELECT series_ticker, max(event_date) AS l,
                  max(CASE WHEN all_markets_finalized THEN event_date END) AS fin
           FROM stored GROUP BY ALL),
frontier AS (
  SELECT DISTINCT s.series_ticker, s.event_date FROM stored s JOIN latest l USING (series_ticker)
  WHERE l.fin IS NULL OR s.event_date > l.fin
),
work AS (
  SELECT * FROM (
    SELECT a.series_ticker, a.event_date,
           CASE WHEN l.l IS NULL THEN 'empty_store' WHEN a.event_date > l.l THEN 'new'
                WHEN fr.event_date IS NOT NULL THEN 'refresh' END AS reason
    FROM avail a LEFT JOIN latest l USING (series_ticker)
    LEFT JOIN frontier fr ON fr.series_ticker = a.series_ticker AND fr.event_date = a.event_date)
  WHERE reason IS NOT NULL
)"""

SELECT_INCREMENTAL_WORK = _WORK + """
SELECT * FROM work"""

CURRENT_CONTRACTS = _DOCS + f""",
at_time AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_ticker ORDER BY collected_at_utc DESC) AS rn
    FROM doc WHERE event_date IS NOT NULL AND collected_ts <= CAST({AS_OF} AS TIMESTAMP)) WHERE rn = 1
),
today AS (
  SELECT a.* FROM at_time a JOIN stations s ON s.series_ticker = a.series_ticker
  WHERE a.event_date = CAST(timezone(s.time_zone, {AS_OF}) AS DATE)
)
SELECT series_ticker, event_date, event_ticker, title, sub_title, category, mutually_exclusive, status,
       winning_market_ticker, winning_market_subtitle, collected_at_utc, m.ticker AS market_ticker,
       m.event_ticker AS market_event_ticker, m.subtitle AS market_subtitle, m.yes_sub_title,
       m.strike_type, m.floor_strike, m.cap_strike, m.status AS market_status, m.result AS market_result
FROM (SELECT *, unnest(contracts) AS m FROM today)"""

_CENTS = "CAST(round_even(try_cast(trim({x}) AS DECIMAL(24,8)) * 100, 0) AS INTEGER)"

PRICE_CONTRACTS = f"""
WITH m AS (SELECT event_ticker, collected_at_utc, unnest(markets) AS m FROM market_events),
c AS (
  SELECT event_ticker, collected_at_utc, m.ticker AS ticker,
         {_CENTS.format(x='m.yes_bid_dollars')} AS bid_cents,
         {_CENTS.format(x='m.yes_ask_dollars')} AS ask_cents,
         {_CENTS.format(x='m.last_price_dollars')} AS last_cents
  FROM m
)
SELECT *, CASE WHEN bid_cents IS NOT NULL AND ask_cents IS NOT NULL
               THEN CAST(round_even((bid_cents + ask_cents) / 2.0, 0) AS INTEGER) ELSE last_cents END AS mid_cents
FROM c"""

CANDLE_REQUEST_PLAN = _WORK + """,
chosen AS (
  SELECT d.* FROM latest_doc d JOIN work w ON w.series_ticker = d.series_ticker AND w.event_date = d.event_date
),
req AS (
  SELECT c.series_ticker, c.m.ticker AS market_ticker, c.event_date, s.time_zone
  FROM (SELECT *, unnest(contracts) AS m FROM chosen) c JOIN stations s ON s.series_ticker = c.series_ticker
  WHERE coalesce(length(c.m.ticker), 0) > 0
)
SELECT series_ticker, market_ticker, event_date,
       CAST(epoch(timezone(time_zone, CAST(event_date AS TIMESTAMP))) AS BIGINT) AS start_ts,
       CAST(epoch(timezone(time_zone, CAST(event_date + 1 AS TIMESTAMP))) AS BIGINT) - 1 AS end_ts,
       1 AS period_interval,
       coalesce(nullif(regexp_extract(market_ticker, '^' || series_ticker || '-\\d{2}[A-Z]{3}\\d{2}-(.+)$', 1), ''),
                market_ticker) || '.json' AS output_name
FROM req"""
