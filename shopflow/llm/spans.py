"""Columns of text spans: arrays of (kind, start, end), in code points with the end exclusive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind: string, start: long, end: long>>"
CHUNK = 1024  # characters
GROUP = 256  # spans


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def only_kinds(spans: Column, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def spans_text(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; a span that begins inside an earlier one goes with it.

    ``spans`` are in order of their start.  The time grows in proportion to the text and to
    its spans: gaps are cut from small chunks of the text, never by counting from its start,
    and spans are replaced in groups, so that only a short part of the result is rebuilt.
    """
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
    last = F.call_function("div", F.size(spans) - 1, F.lit(GROUP)).cast("int")
    groups = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(spans, i * GROUP + 1, GROUP))
    reach = F.transform(groups, lambda group: F.array_max(group["end"]))
    # as the values of lambda variables, these arrays are made once for each text and not once for each span
    once = F.array(F.struct(chunks.alias("chunks"), groups.alias("groups"), reach.alias("reach")))
    return F.when(F.size(spans) > 0, F.element_at(F.transform(once, _redacted), 1)).otherwise(text)


def _redacted(source: Column) -> Column:
    def between(low: Column, high: Column) -> Column:
        first = F.call_function("div", low, F.lit(CHUNK))
        count = F.call_function("div", high - 1, F.lit(CHUNK)) - first + 1
        several = F.array_join(F.slice(source["chunks"], (first + 1).cast("int"), count.cast("int")), "")
        near = F.when(count > 1, several).otherwise(F.coalesce(F.get(source["chunks"], first.cast("int")), F.lit("")))
        return F.substring(near, (low % CHUNK + 1).cast("int"), (high - low).cast("int"))

    def reached(groups: Column) -> Column:
        """Where the spans of the first ``groups`` groups end."""
        return F.coalesce(F.array_max(F.slice(source["reach"], F.lit(1), groups)), F.lit(0).cast("long"))

    def step(state: Column, span: Column) -> Column:
        fresh = F.concat(state["part"], between(state["at"], span["start"]), F.lit("<"), span["kind"], F.lit(">"))
        return F.struct(
            F.when(span["start"] >= state["at"], fresh).otherwise(state["part"]).alias("part"),
            F.greatest(state["at"], span["end"]).alias("at"))

    parts = F.transform(source["groups"], lambda group, i: F.aggregate(
        group, F.struct(F.lit("").alias("part"), reached(i).alias("at")), step, lambda state: state["part"]))
    end, length = reached(F.size(source["reach"])), F.size(source["chunks"]).cast("long") * CHUNK
    return F.concat(F.array_join(parts, ""), between(end, F.greatest(end, length)))
