"""Chat formatting: conversations as turn-aligned training windows with a loss mask.

Everything is a DataFrame expression. A turn is written as

    <|im_start|>role<|im_sep|>text<|im_end|>

Control strings inside roles and texts are escaped by a backslash after their
first character; one more is added where backslashes stand there already, so
the step can always be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# The template's own markers and those of other common templates, without their first character.
_CONTROL = r"\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|/?SYS>"
TOKEN = r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({_CONTROL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_CONTROL})", "$1$2$3")


def format_windows(turns: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """Cut each conversation into windows of about ``budget`` tokens that begin and end at turns.

    ``turns`` has conv_id, turn, role, text; null roles and texts count as empty,
    and turns with one number go by role, then text. Tokens are words, numbers and
    single signs. Prefix sums of them deal the turns to spans; a turn across a
    span's edge gets a window of its own, so only a turn that is longer than the
    room goes beyond the budget. Later windows begin with the conversation's
    opening system turn and with the last turns before them, ``history`` tokens
    at most. Returns conv_id, window (from 0), formatted, n_repeated (turns that
    earlier windows hold too) and loss, the (start, end) of every assistant text
    that is new in this window, so each is a target once.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    plain = turns.select("conv_id", "turn", *[escape(F.coalesce(c, F.lit(""))).alias(c) for c in ("role", "text")])
    shown = plain.withColumn("shown", F.concat(F.lit(START), "role", F.lit(MIDDLE), "text", F.lit(END))).withColumn("tokens", F.regexp_count("shown", F.lit(TOKEN)))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    sums = shown.select("conv_id", "role", "shown", "tokens", F.length("text").alias("chars"), F.row_number().over(order).alias("n"),
                        F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("at"),
                        F.coalesce(F.sum(F.length("shown")).over(before), F.lit(0)).alias("place"),
                        F.first(F.when(F.col("role") == "system", F.col("tokens")).otherwise(0)).over(order).alias("system"))
    room = F.greatest(F.lit(budget - history) - F.col("system"), F.lit(1))
    first, last = F.floor(F.col("at") / room), F.floor((F.col("at") + F.col("tokens") - 1) / room)
    turn, along = F.struct("n", "role", "shown", "at", "place", "chars"), Window.partitionBy("conv_id").orderBy("at")
    dealt = sums.withColumn("span", 2 * first + (first != last).cast("int"))
    begins = ~F.lag("span").over(along).eqNullSafe(F.col("span"))
    recent = F.when(begins, F.collect_list(turn).over(along.rangeBetween(-history, -1)))
    spans = (dealt.select("conv_id", "span", turn.alias("turn"), recent.alias("recent"))
             .groupBy("conv_id", "span").agg(F.sort_array(F.collect_list("turn")).alias("fresh"), F.first("recent", ignorenulls=True).alias("recent")))
    in_order = Window.partitionBy("conv_id").orderBy("span")
    near = spans.select("conv_id", "fresh", "recent", (F.row_number().over(in_order) - 1).alias("window"), F.first(F.col("fresh")[0]).over(in_order).alias("opening"))
    is_system = F.col("opening.role") == "system"
    kept = F.when((F.col("window") > 0) & is_system, F.array("opening")).otherwise(F.slice("fresh", 1, 0))
    built = near.withColumn("repeated", F.concat(kept, F.filter("recent", lambda t: ~((t["n"] == 1) & is_system))))
    start = F.length(F.array_join(F.col("repeated.shown"), "")) - F.col("fresh")[0]["place"]
    target = lambda t: (t["place"] + F.length(t["shown"]) - t["chars"] - len(END) + F.col("start")).cast("int")
    return built.withColumn("start", start).select(
        "conv_id", "window", F.array_join(F.concat(F.col("repeated.shown"), F.col("fresh.shown")), "").alias("formatted"), F.size("repeated").alias("n_repeated"),
        F.transform(F.filter("fresh", lambda t: t["role"] == "assistant"),
                    lambda t: F.struct(target(t).alias("start"), (target(t) + t["chars"]).alias("end"))).alias("loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Read windows back: per window its length, its new turns (role, text) and the texts under its loss mask."""
    shown = F.split("formatted", F.lit(r"\Q" + END + r"\E"), -1)
    new = F.slice(shown, F.col("n_repeated") + 1, F.size(shown) - F.col("n_repeated") - 1)
    head = len(START) + 1
    turn = lambda t: F.struct(unescape(F.substring_index(F.substr(t, F.lit(head)), MIDDLE, 1)).alias("role"),
                              unescape(F.substring_index(t, MIDDLE, -1)).alias("text"))
    return windows.select("conv_id", "window", F.length("formatted").alias("chars"), F.transform(new, turn).alias("turns"),
                          F.transform("loss", lambda m: unescape(F.substr("formatted", m["start"] + 1, m["end"] - m["start"]))).alias("targets"))


def window_digests(windows: DataFrame) -> DataFrame:
    """One row per conversation with digests of its turns and targets, as read back from the windows."""
    back = read_windows(windows).select(
        "conv_id", "window", "chars", F.size("turns").alias("n"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("said"),
        F.array_join("targets", "").alias("loss"))
    whole = back.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                        F.sort_array(F.collect_list(F.struct("window", "said", "loss"))).alias("parts"))
    said, loss = F.array_join("parts.said", ""), F.array_join("parts.loss", "")
    return whole.select("conv_id", "n_turns", F.sha2(said, 256).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"),
                        F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
