"""Find and replace stretches of text with Spark's own expressions.

Spark can list the matches of a pattern but not their places. Cutting the text
at the same pattern gives what lies between the matches, so the running length of
both gives every match its start and end in code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudlens.llm.text import let

SPAN = "array<struct<start:int,end:int,kind:string,value:string>>"


def match_spans(text: Column, kind: str, pattern: str | Column, hint: str | None = None,
                keep: Callable[[Column], Column] | None = None) -> Column:
    """All leftmost matches of ``pattern`` that don't overlap, as spans; ``keep`` drops matches afterwards.

    ``pattern`` may differ from row to row. ``hint`` is a quicker pattern that every
    text with a match contains.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern

    def placed(found: Column) -> Column:
        between = F.split(text, pattern)
        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

        def add(a: Column, m: Column) -> Column:
            first = a["at"] + F.length(m["b"])
            last = first + F.length(m["m"])
            span = F.struct(first.alias("start"), last.alias("end"), F.lit(kind).alias("kind"), m["m"].alias("value"))
            return F.struct(last.alias("at"), F.concat(a["spans"], F.array(span)).alias("spans"))

        pairs = F.zip_with(found, F.slice(between, 1, F.size(found)),
                           lambda m, b: F.struct(m.alias("m"), b.alias("b")))
        return F.aggregate(pairs, start, add, lambda a: a["spans"])

    found = F.regexp_extract_all(text, pattern, F.lit(0))
    spans = let(found, lambda f: F.when(F.size(f) == 0, F.array().cast(SPAN)).otherwise(placed(f)))
    if keep is not None:
        spans = F.filter(spans, lambda s: keep(s["value"]))
    return F.when(text.rlike(hint) if hint else F.rlike(text, pattern), spans).otherwise(F.array().cast(SPAN))


def apart(spans: Column) -> Column:
    """Spans in order without those that begin inside an earlier one."""
    return F.aggregate(spans, F.array().cast(SPAN), lambda kept, s: F.when(
        F.coalesce(F.get(kept, F.size(kept) - 1)["end"], F.lit(0)) <= s["start"], F.concat(kept, F.array(s))).otherwise(kept))


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (o["end"] > span["start"]))


def replace_spans(text: Column, spans: Column, put: Callable[[Column], Column]) -> Column:
    """The text with each span replaced by ``put(span)``. Spans come in order; one that begins inside an earlier one is skipped."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(a: Column, s: Column) -> Column:
        before = F.substring(text, a["at"] + 1, s["start"] - a["at"])
        return F.when(s["start"] >= a["at"], F.struct(
            s["end"].alias("at"), F.concat(a["out"], before, put(s)).alias("out"))).otherwise(
            F.struct(a["at"].alias("at"), a["out"].alias("out")))

    rest = F.aggregate(spans, start, add, lambda a: F.concat(
        a["out"], F.substring(text, a["at"] + 1, F.length(text))))
    return F.when(F.size(spans) == 0, text).otherwise(rest)
