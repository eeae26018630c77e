"""Model inputs from forecast discussions, and batch scoring with an injected model.

The model is any picklable object with ``complete(prompt: str) -> str``. It
is called once per prompt inside ``mapInPandas`` tasks (so the calls spread
over the cluster), its reply is kept as text, parsed as JSON by Spark, and a
failing call becomes an ``error`` on that row instead of failing the job.
Replies can be kept in a store so that recomputing never calls the model
again for a page it already answered.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermocline.schemas import FORECAST_REPLY
from thermocline.sources.sinks import read_if_exists

PROMPT_COLUMNS = ["page_id", "issued_local", "day0", "day1", "day2", "weekday_map", "short_term_filtered",
                  "aviation_station_text", "candidate_tickers", "prompt"]

CANDIDATES_BEGIN = "<candidates>"
CANDIDATES_END = "</candidates>"


def build_prompts(pages: DataFrame, candidates: DataFrame) -> DataFrame:
    """One model input per discussion with candidates.

    ``pages`` carries ``page_id``, ``issued_local``, ``short_term_filtered``
    and ``aviation_station_text``; ``candidates`` the priced contracts.
    """
    item = F.struct("event_date", "event_ticker", "market_ticker", "label", "strike_type", "floor_strike",
                    "cap_strike", "bid_cents", "ask_cents", "last_cents", "mid_cents")
    grouped = candidates.groupBy("page_id").agg(
        F.array_sort(F.collect_list("market_ticker")).alias("candidate_tickers"),
        F.to_json(F.array_sort(F.collect_list(item))).alias("_cands_json"))
    df = pages.join(grouped, "page_id")
    day0 = F.to_date("issued_local")
    week = F.transform(F.sequence(day0, F.date_add(day0, 6)),
                       lambda d: F.struct(F.lower(F.date_format(d, "EEEE")).alias("k"), d.alias("v")))
    df = (df.withColumn("day0", day0).withColumn("day1", F.date_add(day0, 1)).withColumn("day2", F.date_add(day0, 2))
            .withColumn("weekday_map", F.map_from_entries(week)))
    prompt = F.concat(
        F.lit("You estimate the daily high temperature at an airport and price temperature contracts.\n"),
        F.lit("Forecast issued (local time): "), F.date_format("issued_local", "yyyy-MM-dd HH:mm"), F.lit("\n"),
        F.lit("Today is "), F.col("day0").cast("string"), F.lit(", tomorrow "), F.col("day1").cast("string"),
        F.lit(", the day after "), F.col("day2").cast("string"), F.lit(".\nWeekdays: "),
        F.to_json("weekday_map"), F.lit("\n\nShort-term discussion:\n"), F.col("short_term_filtered"),
        F.lit("\n\nAviation notes for the station:\n"), F.col("aviation_station_text"),
        F.lit("\n\nPick one event date from the candidates and give every contract of that date a whole-number "
              "probability; probabilities sum to 100 and yes_fair_value_cents equals probability_pct. "
              "Answer with JSON only, with keys target_event_date, estimated_max_temp_f, estimated_range_f "
              "{low, high}, physical_reasoning and markets [{ticker, probability_pct, yes_fair_value_cents}].\n"),
        F.lit(CANDIDATES_BEGIN), F.col("_cands_json"), F.lit(CANDIDATES_END), F.lit("\n"))
    return df.withColumn("prompt", prompt)


class EvenSplitModel:
    """A deterministic baseline: the earliest candidate date, probability split evenly.

    It reads only the candidate block of the prompt, so it needs no network
    and gives the same answer for the same prompt.
    """

    def complete(self, prompt: str) -> str:
        m = re.search(re.escape(CANDIDATES_BEGIN) + "(.*?)" + re.escape(CANDIDATES_END), prompt, re.S)
        if not m:
            raise ValueError("prompt has no candidate block")
        cands = json.loads(m.group(1))
        dates = sorted({c["event_date"] for c in cands})
        target = dates[0]
        tickers = sorted(c["market_ticker"] for c in cands if c["event_date"] == target)
        share, extra = divmod(100, len(tickers))
        markets = [{"ticker": t, "probability_pct": share + (1 if i < extra else 0),
                    "yes_fair_value_cents": share + (1 if i < extra else 0)} for i, t in enumerate(tickers)]
        strikes = [c.get("floor_strike") or c.get("cap_strike") for c in cands if c["event_date"] == target]
        strikes = [s for s in strikes if s is not None]
        mid = int(round(sum(strikes) / len(strikes))) if strikes else 0
        return json.dumps({"target_event_date": target, "estimated_max_temp_f": mid,
                           "estimated_range_f": {"low": mid - 2, "high": mid + 2},
                           "physical_reasoning": "Even split across the day's brackets.", "markets": markets})


REPLY_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("model", T.StringType()),
    T.StructField("reply_text", T.StringType()), T.StructField("error", T.StringType()),
])


def _scorer(model, model_name: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts, errors = [], []
            for prompt in pdf["prompt"]:
                try:
                    texts.append(model.complete(prompt))
                    errors.append(None)
                except Exception as exc:
                    texts.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"page_id": pdf["page_id"], "model": model_name, "reply_text": texts,
                                "error": errors})
    return run


def score_prompts(prompts: DataFrame, model, model_name: str) -> DataFrame:
    """Call ``model`` once per prompt; keep the reply, its parse and any error per row."""
    replies = prompts.select("page_id", "prompt").mapInPandas(_scorer(model, model_name), REPLY_SCHEMA)
    parsed = F.from_json("reply_text", FORECAST_REPLY)
    is_object = F.json_object_keys("reply_text").isNotNull()
    return (replies.withColumn("reply", F.when(is_object, parsed))
                   .withColumn("error", F.coalesce(F.col("error"),
                                                   F.when(F.col("reply_text").isNotNull() & ~is_object,
                                                          F.lit("reply is not a JSON object")))))


def score_new_prompts(prompts: DataFrame, model, model_name: str, store_path: str) -> DataFrame:
    """Score only prompts whose page has no stored reply (failed calls are tried again), append them, return the whole store."""
    spark = prompts.sparkSession
    stored = read_if_exists(spark, store_path)
    todo = prompts if stored is None else prompts.join(stored.where("reply_text is not null").select("page_id"), "page_id", "left_anti")
    score_prompts(todo, model, model_name).select(*[f.name for f in REPLY_SCHEMA.fields]) \
        .write.mode("append").parquet(store_path)
    return spark.read.parquet(store_path)
