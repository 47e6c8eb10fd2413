"""A toxicity classifier that is trained not to react to the groups a text names.

The classifier is a logistic regression on the words of a text and their first
letters, which survive inflection.  Besides the labels it sees counterfactuals:
each training text that names a group (see ``IDENTITY_TERMS``) is also read with
the group swapped for another one, and the squared change of its score is part
of the loss.  A neutral mention of a group that is often insulted thus doesn't
count as an insult.

Spark counts the features of a sample of bounded size and chooses the telling
ones.  Training on these runs in the driver; scoring reads every text whole on
the executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.batches import add_columns
from vitrina.llm.lineage import stored

#: Terms of one line stand in for each other.
IDENTITY_TERMS = (
    ("men", "women"),
    ("man", "woman"),
    ("male", "female", "transgender"),
    ("straight", "gay", "lesbian", "bisexual", "queer"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("white", "black", "asian", "latino", "arab"),
    ("american", "mexican", "chinese", "indian", "african", "european"),
    ("young", "old", "elderly"),
    ("deaf", "blind", "disabled", "autistic"),
)
_SWAP = {term: line[(k + 1) % len(line)] for line in IDENTITY_TERMS for k, term in enumerate(line)}
_WORD = re.compile(r"\w+")
_PREFIXES = (3, 4, 5, 6)
_CACHED_WORDS = 150_000
_FEATURE_BITS = 23
_TEXTS_AT_ONCE = 500


def _features(word: str) -> tuple[int, ...]:
    starts = [f"{word[:n]}*" for n in _PREFIXES if len(word) > n]
    return tuple(xxhash.xxh3_64_intdigest(x) >> 64 - _FEATURE_BITS for x in (word, *starts))


def _feature_sets(texts: Iterable[str | None]) -> Iterable[tuple[np.ndarray, np.ndarray | None]]:
    """The features of each text, and those of its counterfactual where it names a group."""
    pack = lambda words: np.unique(np.array([f for w in words for f in _features(w)], np.int32))
    for text in texts:
        words = set(_WORD.findall((text or "").lower()))
        swapped = {_SWAP.get(w, w) for w in words} if not words.isdisjoint(_SWAP) else None
        yield pack(words), None if swapped is None else pack(swapped)


@dataclass(frozen=True)
class ToxicityModel:
    features: np.ndarray  # sorted
    weights: np.ndarray
    bias: float

    def scores(self, texts: Iterable[str | None]) -> Iterable[float]:
        weight = dict(zip(self.features.tolist(), self.weights.tolist()))
        known: dict[str, tuple[int, ...]] = {}
        for text in texts:
            found = set()
            for word in set(_WORD.findall((text or "").lower())):
                hits = known.get(word)
                if hits is None:
                    if len(known) >= _CACHED_WORDS:
                        known.clear()
                    hits = known[word] = tuple(f for f in _features(word) if f in weight)
                found.update(hits)
            total = self.bias + sum(weight[f] for f in sorted(found))
            yield float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


class _Rows:
    """Binary rows over the chosen features, for products with weights."""

    def __init__(self, sets: pa.ChunkedArray, chosen: np.ndarray):
        self.n, self.width = len(sets), len(chosen)
        self.row = np.repeat(np.arange(self.n), pc.list_value_length(sets).to_numpy())
        self.column = np.searchsorted(chosen, pc.list_flatten(sets).to_numpy())

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], self.n)

    def back(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, values[self.row], self.width)


def _telling_features(read: DataFrame, n: int, toxic: int, most: int) -> np.ndarray:
    """The features that tell most about the label, by the likelihood ratio of their counts; sorted."""
    counts = read.select("toxic", F.explode("own").alias("feature")).groupBy("feature")
    counts = counts.agg(F.count("*").alias("n"), F.sum("toxic").alias("k")).where("n >= 2")
    rate, share = toxic / n, (F.col("k") + 0.1) / (F.col("n") + 0.2)
    gain = F.col("k") * F.log(share / rate) + (F.col("n") - F.col("k")) * F.log((1 - share) / (1 - rate))
    counts = stored(counts.select("feature", gain.alias("gain")))
    # Among so many features, this much gain still comes about by chance.
    by_chance = float(np.log(max(1, counts.count())))
    best = counts.where(F.col("gain") > by_chance).orderBy(F.desc("gain"), "feature").limit(most)
    return np.sort(np.array([r["feature"] for r in best.collect()], np.int32))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample: int = 20_000,
    features: int = 3_000,
    fairness: float = 1.0,
    ridge: float = 2e-5,
    steps: int = 1_000,
) -> ToxicityModel:
    """Fit on the texts of ``docs`` that ``labels`` marks as toxic (1) or not (0).

    At most ``sample`` labels are used, chosen by the hash of ``doc_id``, so the
    texts meet them without a shuffle.  ``fairness`` weighs the squared score
    change under swapped groups.  Rows without label or id are left out.  With no
    rows, or one label only, every score is that label's share."""
    labels = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    read = add_columns(rows, ["text"], _feature_sets, {"own": "array<int>", "swapped": "array<int>"}, _TEXTS_AT_ONCE)
    read = stored(read.select("doc_id", "toxic", "own", "swapped"))
    n, n_toxic = read.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    rate = (n_toxic + 0.5) / (n + 1) if n else 0.0
    chosen = _telling_features(read, n, n_toxic, features) if 0 < n_toxic < n else np.empty(0, np.int32)
    if not len(chosen):
        return ToxicityModel(np.empty(0, np.int32), np.empty(0), float(np.log(max(rate, 1e-9) / max(1 - rate, 1e-9))))
    listed = F.split(F.lit(",".join(map(str, chosen))), ",").cast("array<int>")
    kept = read.select("doc_id", "toxic", *(F.array_intersect(c, listed).alias(c) for c in ("own", "swapped")))
    kept = kept.toArrow().sort_by("doc_id")
    toxic, named = kept["toxic"].to_numpy().astype(float), kept.filter(pc.is_valid(kept["swapped"]))
    rows, before, after = (_Rows(x, chosen) for x in (kept["own"], named["own"], named["swapped"]))
    # Accelerated gradient descent, each feature scaled by how often it occurs.
    scale = 1 / np.sqrt(np.bincount(rows.column, minlength=len(chosen)) / rows.n + 1e-3)

    def unfairness(w: np.ndarray) -> np.ndarray:
        change = before.times(w) - after.times(w)
        return fairness * (before.back(change) - after.back(change)) / rows.n

    # The steepest curvature of the loss bounds the step; power iteration finds it.
    steepest, curvature = np.ones(len(chosen) + 1), 1.0
    for _ in range(30):
        steepest /= np.linalg.norm(steepest)
        w = steepest[:-1] * scale
        total = (rows.times(w) + steepest[-1]) / 4 / rows.n
        steepest = np.append((rows.back(total) + ridge * w + unfairness(w)) * scale, total.sum())
        curvature = np.linalg.norm(steepest)
    size = 0.9 / curvature
    weights = np.append(np.zeros(len(chosen)), np.log(rate / (1 - rate)))
    ahead = weights
    for step in range(steps):
        w, bias = ahead[:-1] * scale, ahead[-1]
        error = 1 / (1 + np.exp(-np.clip(rows.times(w) + bias, -30, 30))) - toxic
        slope = rows.back(error) / rows.n + ridge * w + unfairness(w)
        new = ahead - size * np.append(slope * scale, error.mean())
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return ToxicityModel(chosen, weights[:-1] * scale, float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Each input row as the struct ``row`` with its ``score`` from 0 to 1.

    Null and empty texts get the score of a text without telling words; repeated
    rows get equal scores."""
    rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))
    scored = add_columns(rows, ["text"], lambda texts: ((s,) for s in model.scores(texts)), {"score": "double"})
    return scored.select("row", "score")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The documents that score below ``threshold``, in their own columns."""
    kept = score_toxicity(docs, model).where(F.col("score") < threshold)
    return kept.select(*(F.col("row")[c].alias(c) for c in docs.columns))
