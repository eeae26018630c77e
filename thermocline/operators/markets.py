"""Contract events: dates from tickers, contract lists, documents, frontier and prices.

A market *series* has one *event* per date; each event lists contracts, one
per temperature bracket. Events are collected several times as they move
from open to finalized, and a collection may arrive with an empty contract
list that a second listing fills in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermocline.functions import numeric as N
from thermocline.functions.timeutil import iso_instant, local_midnight, local_wall
from thermocline.schemas import CONTRACT_NAMES
from thermocline.session import sized_broadcast

# An event ticker ends in -YYMONDD: two-digit year, upper-case English month, day.
TICKER_DATE = r"-(\d{2}[A-Z]{3}\d{2})$"


def event_date_of(ticker: Column) -> Column:
    """Event date from a ticker ending ``-YYMONDD`` (year 2000+YY); NULL if invalid."""
    code = F.regexp_extract(ticker, TICKER_DATE, 1)
    return F.when(code != "", F.try_to_date(code, "yyMMMdd"))


def date_events(events: DataFrame) -> DataFrame:
    """Distinct (series, event) with its event date; unparsable tickers are flagged."""
    d = events.select("series_ticker", "event_ticker").distinct()
    d = d.withColumn("event_date", event_date_of(F.col("event_ticker")))
    return d.withColumn("reject_reason",
                        F.when(F.col("event_date").isNull(), F.lit("unparsable_date")))


def latest_listing(contracts: DataFrame) -> DataFrame:
    """Per event, the separately listed contracts at their latest collection, by ticker."""
    w = Window.partitionBy("event_ticker")
    latest = (contracts.withColumn("_latest", F.max("collected_at_utc").over(w))
              .filter(F.col("collected_at_utc") == F.col("_latest"))
              .dropDuplicates(["event_ticker", "ticker"]))
    keyed = F.struct(F.col("ticker").alias("k"), F.struct(*CONTRACT_NAMES).alias("c"))
    return latest.groupBy("event_ticker").agg(
        F.transform(F.array_sort(F.collect_list(keyed)), lambda x: x["c"]).alias("listing"))


def attach_markets(events: DataFrame, contracts: DataFrame) -> DataFrame:
    """Each collection's contracts: nested when non-empty, else the listing, else none."""
    j = events.join(latest_listing(contracts), "event_ticker", "left")
    nested = F.coalesce(F.size("markets"), F.lit(0)) > 0
    listed = F.coalesce(F.size("listing"), F.lit(0)) > 0
    empty = F.array().cast(events.schema["markets"].dataType)
    return (j.withColumn("contracts", F.when(nested, F.col("markets"))
                         .when(listed, F.col("listing")).otherwise(empty))
             .withColumn("contract_source", F.when(nested, "nested").when(listed, "listing")
                         .otherwise("none"))
             .withColumn("contract_count", F.size("contracts").cast("int"))
             .withColumn("market_tickers", F.transform("contracts", lambda c: c["ticker"]))
             .drop("listing"))


def build_event_documents(events: DataFrame, contracts: DataFrame) -> DataFrame:
    """One document per collection: date, contracts, finality and winner."""
    d = attach_markets(events, contracts).withColumn("event_date", event_date_of(F.col("event_ticker")))
    fin = F.forall("contracts", lambda c: F.coalesce(F.lower(c["status"]) == "finalized", F.lit(False)))
    winner = F.get(F.filter("contracts", lambda c: F.coalesce(F.lower(c["result"]) == "yes",
                                                              F.lit(False))), 0)
    subtitle = F.coalesce(F.nullif(F.col("_win.subtitle"), F.lit("")), F.col("_win.yes_sub_title"))
    return (d.withColumn("all_markets_finalized", (F.col("contract_count") > 0) & fin)
             .withColumn("_win", winner)
             .withColumn("winning_market_ticker", F.col("_win.ticker"))
             .withColumn("winning_market_subtitle", F.when(F.col("_win").isNotNull(), subtitle))
             .drop("_win")
             .withColumn("collected_ts", iso_instant("collected_at_utc")))


DOCUMENT_COLUMNS = ["series_ticker", "event_ticker", "event_date", "collected_at_utc", "status",
                    "contract_count", "market_tickers", "all_markets_finalized",
                    "winning_market_ticker", "winning_market_subtitle"]


def latest_documents(documents: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Per event ticker with a valid date, the document of its latest collection (by ``as_of``)."""
    d = documents.filter(F.col("event_date").isNotNull())
    if as_of is not None:
        d = d.filter(F.col("collected_ts") <= as_of)
    w = Window.partitionBy("event_ticker").orderBy(F.col("collected_at_utc").desc())
    return d.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def refresh_frontier(stored: DataFrame) -> DataFrame:
    """Per series, stored dates after the newest finalized one (all when none is)."""
    f = stored.groupBy("series_ticker").agg(
        F.max(F.when(F.col("all_markets_finalized"), F.col("event_date"))).alias("_fin"))
    j = stored.select("series_ticker", "event_date").join(f, "series_ticker")
    return (j.filter(F.col("_fin").isNull() | (F.col("event_date") > F.col("_fin")))
             .select("series_ticker", "event_date").distinct())


def select_incremental_work(available: DataFrame, stored: DataFrame) -> DataFrame:
    """Dates a run fetches: all for an empty store, dates after the latest stored, the frontier.

    ``available`` has ``(series_ticker, event_date)``; ``stored`` holds the
    latest stored document per event. Old gaps are not back-filled.
    """
    latest = stored.groupBy("series_ticker").agg(F.max("event_date").alias("_latest"))
    frontier = refresh_frontier(stored).withColumn("_refresh", F.lit(True))
    j = (available.select("series_ticker", "event_date").distinct()
         .join(latest, "series_ticker", "left")
         .join(frontier, ["series_ticker", "event_date"], "left"))
    reason = (F.when(F.col("_latest").isNull(), "empty_store")
              .when(F.col("event_date") > F.col("_latest"), "new")
              .when(F.col("_refresh"), "refresh"))
    return (j.withColumn("reason", reason).filter(F.col("reason").isNotNull())
             .select("series_ticker", "event_date", "reason"))


def series_zones(stations: DataFrame) -> DataFrame:
    """``series_ticker -> (station_id, time_zone)``, broadcast when small."""
    return sized_broadcast(stations.select("series_ticker", "station_id", "time_zone")
                           .dropDuplicates(["series_ticker"]))


def explode_contracts(documents: DataFrame) -> DataFrame:
    return documents.select("*", F.explode("contracts").alias("m"))


def todays_contracts(documents: DataFrame, stations: DataFrame, as_of: Column) -> DataFrame:
    """Contracts ``m`` of events dated the station's local day of ``as_of``, as last collected by then."""
    docs = latest_documents(documents, as_of).join(series_zones(stations), "series_ticker")
    today = F.to_date(local_wall(as_of, F.col("time_zone")))
    return explode_contracts(docs.filter(F.col("event_date") == today))


def current_contracts(documents: DataFrame, stations: DataFrame, as_of: Column) -> DataFrame:
    """Today's contracts with the columns of their event."""
    m = F.col("m")
    return todays_contracts(documents, stations, as_of).select(
        "series_ticker", "station_id", "event_date", "event_ticker", "title", "sub_title", "category",
        "mutually_exclusive", "status", "winning_market_ticker", "winning_market_subtitle",
        "collected_at_utc", m.ticker.alias("market_ticker"), m.event_ticker.alias("market_event_ticker"),
        m.subtitle.alias("market_subtitle"), m.yes_sub_title.alias("yes_sub_title"),
        m.strike_type.alias("strike_type"), m.floor_strike.alias("floor_strike"),
        m.cap_strike.alias("cap_strike"), m.status.alias("market_status"),
        m.result.alias("market_result"))


def fits_strikes(temp_f: Column, contract: Column) -> Column:
    """Whether a whole °F settles a contract as yes; NULL where its type or strikes do not say."""
    kind = contract.strike_type
    return (F.when(kind == "less", temp_f < contract.cap_strike)
            .when(kind == "greater", temp_f > contract.floor_strike)
            .when((kind == "between") & contract.floor_strike.isNotNull() & contract.cap_strike.isNotNull(),
                  temp_f.between(contract.floor_strike, contract.cap_strike)))


def with_prices(df: DataFrame, c: Column) -> DataFrame:
    """Add cents columns from contract struct ``c``."""
    return (df.withColumn("bid_cents", N.cents(c.yes_bid_dollars))
              .withColumn("ask_cents", N.cents(c.yes_ask_dollars))
              .withColumn("last_cents", N.cents(c.last_price_dollars))
              .withColumn("mid_cents", N.mid_cents(F.col("bid_cents"), F.col("ask_cents"),
                                                   F.col("last_cents"))))


def price_contracts(events: DataFrame) -> DataFrame:
    """Bid, ask, last and midpoint cents of every nested contract of every collection."""
    m = events.select("event_ticker", "collected_at_utc", F.explode("markets").alias("m"))
    return with_prices(m, F.col("m")).select(
        "event_ticker", "collected_at_utc", F.col("m.ticker").alias("ticker"),
        "bid_cents", "ask_cents", "last_cents", "mid_cents")


def candle_requests(documents: DataFrame, work: DataFrame, stations: DataFrame,
                    period_minutes: int = 1) -> DataFrame:
    """One price-history request per contract of the selected event dates.

    Bounds are local 00:00:00 to the next local midnight minus one second, so
    DST days span 82,799 or 89,999 seconds.
    """
    docs = latest_documents(documents).join(
        work.select("series_ticker", "event_date"), ["series_ticker", "event_date"], "left_semi")
    docs = docs.join(series_zones(stations), "series_ticker")
    rows = explode_contracts(docs).filter(F.coalesce(F.length(F.col("m.ticker")), F.lit(0)) > 0)
    ticker = F.col("m.ticker")
    prefix = F.concat(F.col("series_ticker"), F.lit("-"))
    rest = F.when(F.startswith(ticker, prefix), F.substring(ticker, F.length(prefix) + 1, 1 << 20))
    suffix = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^\d{2}[A-Z]{3}\d{2}-(.+)$", 1)
    start = local_midnight(F.col("event_date"), F.col("time_zone"))
    end = local_midnight(F.date_add("event_date", 1), F.col("time_zone"))
    return rows.select(
        "series_ticker", ticker.alias("market_ticker"), "event_date",
        F.unix_seconds(start).alias("start_ts"), (F.unix_seconds(end) - 1).alias("end_ts"),
        F.lit(period_minutes).cast("int").alias("period_interval"),
        F.concat(F.when(suffix != "", suffix).otherwise(ticker), F.lit(".json")).alias("output_name"))
