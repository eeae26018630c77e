"""Text helpers as Spark column expressions: HTML reduction, lines and stripping.

All work stays in JVM regular expressions and array functions, row by row,
so document jobs never shuffle a page or call Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermocline.functions.numeric import col_

WS = r"[ \t\n\x0B\f\r]"


def normalize_newlines(c: str | Column) -> Column:
    return F.regexp_replace(F.regexp_replace(col_(c), "\r\n", "\n"), "\r", "\n")


def strip(c: Column) -> Column:
    """Remove leading and trailing whitespace (including newlines)."""
    return F.regexp_replace(c, rf"^{WS}+|{WS}+$", "")


def rstrip_lines(c: Column) -> Column:
    """Right-trim every line of a text."""
    return F.regexp_replace(c, r"[ \t\x0B\f\r]+(?=\n|$)", "")


def lines(c: Column) -> Column:
    return F.split(c, "\n", -1)


def trimmed(x: Column) -> Column:
    return F.regexp_replace(x, rf"^{WS}+|{WS}+$", "")


def with_final_newline(c: Column) -> Column:
    return F.concat(strip(c), F.lit("\n"))


def first_index(arr: Column, predicate) -> Column:
    """1-based index of the first element satisfying ``predicate``; 0 when none."""
    return F.array_position(F.transform(arr, lambda x: F.coalesce(predicate(x), F.lit(False))), True)


def first_index_after(arr: Column, start: Column, predicate) -> Column:
    """1-based index of the first element after position ``start`` satisfying ``predicate``; 0 if none."""
    idx = F.transform(arr, lambda x, i: F.when((i + 1 > start) & F.coalesce(predicate(x), F.lit(False)), i + 1))
    return F.coalesce(F.array_min(idx), F.lit(0))


def contains_any(text: Column, needles: list[str] | Column) -> Column:
    arr = needles if isinstance(needles, Column) else F.array(*[F.lit(n) for n in needles])
    return F.exists(arr, lambda k: F.contains(text, k))


def let(value: Column, body) -> Column:
    """Bind ``value`` once and evaluate ``body(value)``.

    Catalyst may inline a projected column into every expression that uses
    it (for instance when a filter is pushed below the projection), which
    repeats costly regular expressions over a whole page. A lambda variable
    is evaluated once per row however often the body refers to it.
    """
    return F.get(F.transform(F.array(value), body), 0)
