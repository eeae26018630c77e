"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

All steps are DataFrame expressions. The patterns use possessive repeats and
begin only where a run of their first characters begins (or where the last match
ended), so they take linear time on any text and find the leftmost matches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.functions.text import let
from thermocline.llm.common import documents, replace_columns

NEAR = 40
LEAST_SCORE = 0.5
BLOCK = 1000
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Every second digit from the right counts double, less nine where that has two digits; the sum ends in zero."""
    figures = F.filter(F.split(F.reverse(number), ""), lambda d: d != "")
    worth = F.transform(figures, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((2 * d.cast("int")) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(worth, F.lit(0), lambda a, x: a + x) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """The first four characters go to the end, letters count 10 to 35, and the number leaves 1 when divided by 97."""
    turned = F.regexp_replace(account, r"^(.{4})(.*)$", "$2$1")
    values = F.transform(F.filter(F.split(turned, ""), lambda c: c != ""),
                         lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55))
    return F.aggregate(values, F.lit(0), lambda a, v: F.when(v < 10, a * 10 + v).otherwise(a * 100 + v) % 97) == 1


@dataclass(frozen=True)
class Kind:
    """``score`` is what a confirmed match has by itself; ``words`` nearby raise it by 0.4."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    words: str


_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v: F.lit(True), 0.6, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"), 0.5, "address|host|server|login"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         lambda v: F.length(digits(v)).between(13, 19) & passes_luhn(digits(v)), 0.6, "card|credit|visa|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda v: F.length(digits(v)).between(9, 15), 0.5, "phone|call|tel|mobile|fax"),
    Kind("iban", r"(?<![A-Z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         lambda v: F.length(F.replace(v, F.lit(" "))).between(15, 34) & passes_mod_97(F.replace(v, F.lit(" "))), 0.6, "account|iban|bank|transfer"),
    Kind("secret", r"(?<![A-Za-z0-9])(?=[a-z]*+[0-9])[a-z0-9]{32,}+(?![A-Za-z0-9])",
         lambda v: F.lit(True), 0.2, "token|secret|key|password"),
)
#: Kinds whose confirmed matches always count, whatever words stand nearby.
CERTAIN = ("email", "ip", "card", "phone")


def running(values: Column, join: Callable[[Column, Column], Column], start: Column, levels: int = 3) -> Column:
    """For each value what ``join`` makes of ``start`` and all values before it.

    Values go in blocks of 16, whose own results go the same way, ``levels`` deep; so the
    work hardly grows faster than the number of values.
    """
    none = F.slice(F.array(start), 1, 0)
    def along(block: Column, first: Column) -> Column:
        step = lambda a, v: F.struct(join(a["now"], v).alias("now"), F.concat(a["seen"], F.array(a["now"])).alias("seen"))
        return F.aggregate(block, F.struct(first.alias("now"), none.alias("seen")), step, lambda a: a["seen"])

    def by_block(held: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(held) - 1) / 16).cast("int")), lambda b: F.slice(held, b * 16 + 1, F.lit(16)))
        whole = lambda found: F.flatten(F.zip_with(found, running(F.transform(found, lambda block: F.aggregate(block, start, join)), join, start, levels - 1), along))
        return F.when(F.size(held) <= 16, along(held, start)).otherwise(let(blocks, whole))

    return let(values, by_block) if levels > 1 else along(values, start)


def text_blocks(text: Column) -> Column:
    """The text in blocks of ``BLOCK`` characters, as finding a place in a string takes time up to that place."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))


def part(blocks: Column, start: Column, size: Column) -> Column:
    """``size`` characters from ``start`` on."""
    first = F.floor(start / BLOCK).cast("int")
    held = F.slice(blocks, first + 1, F.floor((start + size) / BLOCK).cast("int") - first + 1)
    return F.substr(F.array_join(held, ""), start % BLOCK + 1, size)


def find(text: Column, kind: Kind) -> Column:
    """Confirmed matches of one kind as (kind, start, end, score), in code points, in order."""
    gaps, hits = F.split(text, F.lit(kind.pattern), -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    pairs = F.arrays_zip(F.transform(gaps, F.length).alias("gap"), hits.alias("hit"))
    size = lambda p: p["gap"] + F.coalesce(F.length(p["hit"]), F.lit(0))
    placed = lambda p: F.zip_with(p, running(F.transform(p, size), lambda a, v: a + v, F.lit(0)), lambda m, at: F.struct(
        m["hit"].alias("hit"), (at + m["gap"]).alias("start"), (at + m["gap"] + F.length(m["hit"])).alias("end")))
    found = F.filter(let(pairs, placed), lambda m: m["hit"].isNotNull() & kind.confirm(m["hit"]))

    def scored(matches: Column, blocks: Column) -> Column:
        around = lambda m: F.lower(part(blocks, F.greatest(m["start"] - NEAR, F.lit(0)), m["end"] - m["start"] + 2 * NEAR))
        return F.transform(matches, lambda m: F.struct(
            F.lit(kind.name).alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
            (F.lit(kind.score) + F.when(around(m).rlike(kind.words), 0.4).otherwise(0.0)).alias("score")))

    out = let(found, lambda f: F.when(F.size(f) == 0, F.array().cast(SPANS)).otherwise(let(text_blocks(text), lambda b: scored(f, b))))
    return out if kind.name in CERTAIN else F.filter(out, lambda m: m["score"] >= LEAST_SCORE)


def find_private_data(docs: DataFrame) -> DataFrame:
    """Add private_spans: every (kind, start, end, score) by kind, then place. A null text has none.

    E-mail and network addresses, card and phone numbers always count once they are
    confirmed; account numbers and secrets also need a score of 0.5. Spans of one
    kind never overlap; those of different kinds may.
    """
    text = F.coalesce("text", F.lit(""))
    return replace_columns(docs, private_spans=F.concat(*[find(text, kind) for kind in KINDS]))


def redact(docs: DataFrame) -> DataFrame:
    """Replace every span of ``find_private_data`` by its kind in brackets; overlapping spans leave no part behind."""
    spans = F.array_sort(F.transform("private_spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def clean(found: Column, blocks: Column) -> Column:
        seen = running(F.transform(found, lambda s: s["end"]), lambda a, v: F.greatest(a, v), F.lit(0))
        piece = lambda s, at: F.when(s["end"] <= at, "").otherwise(
            F.concat(part(blocks, at, F.greatest(s["start"] - at, F.lit(0))), F.lit("["), F.upper(s["kind"]), F.lit("]")))
        rest = F.substr("text", F.array_max(F.transform(found, lambda s: s["end"])) + 1)
        return F.concat(F.array_join(F.zip_with(found, seen, piece), ""), rest)

    masked = let(spans, lambda found: let(text_blocks(F.col("text")), lambda blocks: clean(found, blocks)))
    return replace_columns(docs, text=F.when(F.size("private_spans") == 0, F.col("text")).otherwise(masked))


def private_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents: counts and places per document."""
    found = find_private_data(documents(spark, root))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("private_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in CERTAIN],
                        F.sha2(written(F.filter("private_spans", lambda s: s["kind"].isin(*CERTAIN))), 256).alias("base_sha256"),
                        written("private_spans").alias("spans"))
