"""A quality score learned from preferences: which of two texts is the better one.

In the Bradley-Terry model a text beats another with a probability that depends
on the difference of their scores.  Scores are sums of weighted features of the
text's form (see ``MEASURES``), so the weights follow from logistic loss on
feature differences of pairs.  Texts in the lowest quantile, as large as the
share of poor texts, then count as poor.

Training reads every labelled text, and each takes part in pairs.  The executors
add up what the pairs say about the weights; the driver only gets the sums.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.batches import add_columns
from vitrina.llm.lineage import stored
from vitrina.llm.numbering import numbered

#: About so many texts are compared with each other in one task.
_GROUP = 10_000

#: What is measured of each text.
MEASURES = (
    "words", "word length", "longest word", "distinct words", "most common word", "distinct word pairs",
    "words per line", "words in repeated lines", "lines with an end mark",
    "capitals", "digits", "white space", "end marks", "other marks", "bytes beyond ASCII",
)
_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\r\x0b\x0c", b".,!?;:'\"-", b"#$%&()*+/<=>@[\\]^_`{|}~", bytes(range(128, 256)))
_IN_CLASS = np.array([[b in c for c in _CLASSES] for b in range(256)], float)


def measure(text: str | None) -> list[float]:
    """The ``MEASURES`` of a text, mostly as shares; all 0 for a text without words."""
    data = text.encode("utf-8", "replace") if text else b""
    words = data.split()
    if not words:
        return [0.0] * len(MEASURES)
    n, counts = len(words), Counter(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated = sum(len(line.split()) * (k - 1) for line, k in Counter(lines).items() if k > 1)
    in_classes = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _IN_CLASS / len(data)
    return [
        np.log(n),
        sum(map(len, words)) / n,
        np.log(max(map(len, words))),
        len(counts) / n,
        max(counts.values()) / n,
        len(set(zip(words, words[1:]))) / max(n - 1, 1),
        np.log(n / len(lines)),
        repeated / n,
        sum(line.rstrip()[-1:] in b".!?" for line in lines) / len(lines),
        *in_classes,
    ]


@dataclass(frozen=True)
class QualityModel:
    """``weights[m, k]`` is what a text gains whose measure ``m`` is at least ``cuts[m, k]``."""

    cuts: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: Iterable[str | None]) -> Iterable[float]:
        for text in texts:
            reached = np.array(measure(text))[:, None] >= self.cuts
            yield float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[reached].sum(), -30, 30))))


def _reached(measures: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """A row per text that tells for each measure and edge whether the text reaches it."""
    return (measures[:, :, None] >= edges).reshape(len(measures), -1)


def _grouped(read: DataFrame, n_good: int, n: int, edges: np.ndarray) -> DataFrame:
    """The texts in groups that each hold ``good`` and ``poor`` ones, as bits of ``_reached``.

    Of a label with fewer texts than there are groups, each text is in several."""
    groups = -(-n // _GROUP)
    step = F.when(F.col("quality") == 1, n_good).otherwise(n - n_good).cast("long")
    at = F.sequence(F.col("number") % groups, F.lit(groups - 1).cast("long"), step)
    dealt = numbered(read, "quality", ["doc_id"], "number", parts=64).select("quality", "measures", "doc_id", F.explode(at).alias("group"))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id", kind="stable")
        good = group["quality"].to_numpy() == 1
        bits = np.packbits(_reached(np.stack(group["measures"]), edges), axis=1)
        return pd.DataFrame({"good": [bits[good].tobytes()], "poor": [bits[~good].tobytes()]})

    return stored(dealt.groupBy("group").applyInPandas(pack, "good binary, poor binary"))


def _fit_pairs(groups: DataFrame, width: int, ridge: float, rivals: int, steps: int = 8) -> np.ndarray:
    """Weights that make the good text of each pair win, by Newton's method on the logistic loss.

    Within its group, each text meets ``rivals`` texts of the other label at least."""

    def sums(weights: np.ndarray):
        def add_up(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
            pairs, slope, curve = 0, np.zeros(width), np.zeros((width, width))
            for group in (row for batch in batches for row in batch.to_pylist()):
                good, poor = (
                    np.unpackbits(np.frombuffer(group[k], np.uint8).reshape(-1, -(-width // 8)), axis=1, count=width)
                    for k in ("good", "poor")
                )
                random, most = np.random.default_rng(0), max(len(good), len(poor))
                for _ in range(rivals):
                    better, worse = (np.resize(random.permutation(len(x)), most) for x in (good, poor))
                    differences = good[better].astype(float) - poor[worse]
                    lost = 1 / (1 + np.exp(np.clip(differences @ weights, -30, 30)))
                    pairs, slope = pairs + most, slope + differences.T @ lost
                    curve += (differences * (lost * (1 - lost))[:, None]).T @ differences
            yield pa.RecordBatch.from_pylist([{"pairs": pairs, "sums": np.vstack([slope, curve]).tobytes()}])

        return add_up

    weights = np.zeros(width)
    for _ in range(steps):
        parts = groups.mapInArrow(sums(weights), "pairs long, sums binary").collect()
        total = sum(np.frombuffer(r["sums"]).reshape(width + 1, width) for r in parts) / sum(r["pairs"] for r in parts)
        weights = weights - np.linalg.solve(total[1:] + ridge * np.eye(width), ridge * weights - total[0])
    return weights


def fit_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3, rivals: int = 2, cuts: int = 8, ridge: float = 1e-3
) -> QualityModel:
    """Fit on the texts of ``docs`` that ``labels`` marks with ``quality`` 1 (good) or 0 (poor).

    Each text is compared with ``rivals`` texts of the other label at least.  The
    scores are then shifted so that the lowest quantile of all these texts, as
    large as their share of poor ones, lies below ``threshold``.  Rows without
    label or id are left out.  With no rows, or one label only, every score is
    the share of good texts."""
    labels = labels.where("quality is not null").select("doc_id", (F.col("quality") == 1).cast("int").alias("quality"))
    # Texts are measured before they meet their labels, so that only the measures are shuffled.
    rows = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    read = add_columns(rows, ["text"], lambda texts: ((measure(t),) for t in texts), {"measures": "array<double>"})
    read = stored(read.select("doc_id", "measures").join(labels, "doc_id"))
    n, n_good = read.agg(F.count("*"), F.coalesce(F.sum("quality"), F.lit(0))).first()
    if not 0 < n_good < n:
        share = np.clip(n_good / n if n else 0.5, 1e-6, 1 - 1e-6)
        return QualityModel(np.empty((len(MEASURES), 0)), np.empty((len(MEASURES), 0)), float(np.log(share / (1 - share))))
    # Cuts from both labels alike, as poor texts are rare and stand out at either end.
    ends = np.linspace(0, 1, cuts + 2)[1:-1].tolist()
    quantiles = [F.percentile_approx(F.col("measures")[m], ends, 10_000) for m in range(len(MEASURES))]
    edges = np.sort(np.concatenate([np.array(r[1:]) for r in read.groupBy("quality").agg(*quantiles).collect()], axis=1), axis=1)
    weights = _fit_pairs(_grouped(read, n_good, n, edges), edges.size, ridge, rivals)
    total = add_columns(
        read.select("measures"), ["measures"], lambda x: ((float(t),) for t in _reached(np.array(x), edges) @ weights), {"total": "double"}
    )
    n_poor = n - n_good
    around = F.percentile_approx("total", [(n_poor - 0.5) / n, (n_poor + 0.5) / n], 100_000)
    below, above = total.agg(around).first()[0]
    lowest = below + (above - below) * n_good / n
    return QualityModel(edges, weights.reshape(edges.shape), float(np.log(threshold / (1 - threshold)) - lowest))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Each input row as the struct ``row`` with its ``score`` from 0 to 1, higher for better texts.

    Null and empty texts are scored as texts without words; repeated rows get equal scores."""
    rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))
    scored = add_columns(rows, ["text"], lambda texts: ((s,) for s in model.scores(texts)), {"score": "double"})
    return scored.select("row", "score")
