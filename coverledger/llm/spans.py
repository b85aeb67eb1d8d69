"""Spans found in texts, as arrays of (start, kind number, end) in code points, end exclusive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start: int, kind: int, end: int>>"


def span_list(spans: Column, kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of all spans by start, then in the order of ``kinds``, comma-joined."""
    names = F.array(*[F.lit(k) for k in kinds])
    return F.concat_ws(",", F.transform(
        F.array_sort(spans),
        lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string")),
    ))


def span_count(spans: Column, kind: int) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
