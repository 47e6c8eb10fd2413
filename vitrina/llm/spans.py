"""Finding, listing and masking pieces of texts."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.batches import SPANS, add_columns

#: kind, start, end (exclusive), score from 0 to 1
Span = tuple[str, int, int, float]


def ordered(spans: Iterable[Span], kinds: tuple[str, ...]) -> list[dict]:
    """Spans by start, then in the order of ``kinds``."""
    rank = {kind: k for k, kind in enumerate(kinds)}
    found = sorted(spans, key=lambda s: (s[1], rank[s[0]], s[2]))
    return [{"kind": kind, "start": start, "end": end, "score": score} for kind, start, end, score in found]


def apart(more: Iterable[Span], spans: list[Span]) -> list[Span]:
    """Those of ``more`` that overlap none of ``spans``."""
    held = sorted((s[1], s[2]) for s in spans)
    starts, reach = [s for s, _ in held], list(accumulate((e for _, e in held), max))
    return [s for s in more if not (k := bisect_left(starts, s[2])) or reach[k - 1] <= s[1]]


def find_spans(docs: DataFrame, find: Callable[[str], list[dict]]) -> DataFrame:
    """``doc_id``, ``text`` and the ``spans`` that ``find`` reports; none in a null text."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return add_columns(docs, ["text"], lambda texts: (((find(t) if t else []),) for t in texts), {"spans": SPANS})


def count_kind(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def listed(kinds: tuple[str, ...] | None = None) -> Column:
    """The spans of the given or all kinds as ``kind:start:end``, joined by commas."""
    spans = F.filter("spans", lambda s: s["kind"].isin(*kinds)) if kinds else F.col("spans")
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: str, spans: list[dict], mask: str) -> str:
    """``text`` with each span, or run of overlapping spans, replaced by ``mask``."""
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: s["start"]):
        if span["start"] >= at:
            parts += [text[at : span["start"]], mask]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])
