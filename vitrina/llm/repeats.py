"""Removal of passages that another document already holds.

Every run of ``window`` words is a Rabin-Karp hash.  Spark counts the hashes
in buckets, and a window that also starts in a document with a smaller id is
repeated.  Overlapping and adjoining repeated windows merge into maximal
intervals, whose words are removed.

A batch of documents sends each hash once, under its smallest document, and
settles the batch's other documents on the spot.  A passage that a third of
all documents share therefore costs its bucket one entry per batch, not one
per document.  Hashes keep 56 bits besides their bucket, so that about one
window in 10**9 is taken for a repeat by chance at any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.batches import add_columns
from vitrina.llm.words import hash_words, mix, rolling_hashes, split_words

WINDOW = 13
_BATCH_WORDS = 1_500_000
_PACKED_BYTES = 7
_HASH_MASK = np.uint64(2 ** (8 * _PACKED_BYTES) - 1)
_PAIRS = "hashes binary, ids binary, counts binary"


def _pack(hashes: np.ndarray, docs: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Hashes with their documents; ``docs`` is written as runs of equal ids."""
    starts = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]]) if len(docs) else np.empty(0, int)
    counts = np.diff(np.r_[starts, len(docs)]).astype(np.int32)
    narrow = np.ascontiguousarray(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)[:, :_PACKED_BYTES]
    return narrow.tobytes(), docs[starts].astype(np.int64).tobytes(), counts.tobytes()


def _unpack(rows: pd.DataFrame, prefix: str = "") -> tuple[np.ndarray, np.ndarray]:
    narrow = np.frombuffer(b"".join(rows[prefix + "hashes"]), np.uint8).reshape(-1, _PACKED_BYTES)
    wide = np.zeros((len(narrow), 8), np.uint8)
    wide[:, :_PACKED_BYTES] = narrow
    ids = np.frombuffer(b"".join(rows[prefix + "ids"]), np.int64)
    counts = np.frombuffer(b"".join(rows[prefix + "counts"]), np.int32)
    return wide.view("<u8").ravel(), np.repeat(ids, counts)


def _split(keys: np.ndarray, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """The positions of each key from 0 to n - 1 that occurs, in their order."""
    order = np.argsort(keys, kind="stable")
    edges = np.searchsorted(keys[order], np.arange(n + 1))
    for key in np.flatnonzero(np.diff(edges)):
        yield int(key), order[edges[key] : edges[key + 1]]


def _bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(hashes) >> np.uint64(20)) % np.uint64(buckets)


def _send_windows(window: int, buckets: int):
    """Rows for the buckets: hashes to compare, and repeats already settled."""

    def batch(held: list[tuple[int, np.ndarray]]) -> pd.DataFrame:
        held.sort(key=lambda x: x[0])
        hashes = np.concatenate([h for _, h in held])
        docs = np.repeat(np.array([d for d, _ in held], np.int64), [len(h) for _, h in held])
        _, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        settled = docs[first][inverse] < docs
        asked = np.zeros(len(hashes), bool)
        asked[first] = True
        bucket = _bucket_of(hashes, buckets)
        short = hashes & _HASH_MASK
        rows = []
        for key, at in _split(bucket, buckets):
            ask, tell = at[asked[at]], at[settled[at]]
            rows.append((key, *_pack(short[ask], docs[ask]), *_pack(short[tell], docs[tell])))
        return pd.DataFrame(rows, columns=["bucket", "hashes", "ids", "counts", "told_hashes", "told_ids", "told_counts"])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for frame in frames:
            for doc, text in zip(frame["doc_id"], frame["text"]):
                hashes = rolling_hashes(hash_words(split_words(text)), window)
                if len(hashes):
                    held.append((int(doc), hashes))
                    size += len(hashes)
                if size >= _BATCH_WORDS:
                    yield batch(held)
                    held, size = [], 0
        if held:
            yield batch(held)

    return run


def _find_repeats(groups: int):
    """Of one bucket, the windows that a smaller document holds too, dealt by document."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        hashes, docs = _unpack(rows)
        order = np.lexsort((docs, hashes))
        hashes, docs = hashes[order], docs[order]
        new = np.r_[True, hashes[1:] != hashes[:-1]] if len(hashes) else np.empty(0, bool)
        smallest = docs[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        later = docs > smallest
        told_hashes, told_docs = _unpack(rows, "told_")
        hashes = np.concatenate([hashes[later], told_hashes])
        docs = np.concatenate([docs[later], told_docs])
        order = np.argsort(docs, kind="stable")
        hashes, docs = hashes[order], docs[order]
        group = mix(docs.astype(np.uint64)) % np.uint64(groups)
        return pd.DataFrame(
            [(key, *_pack(hashes[at], docs[at])) for key, at in _split(group, groups)],
            columns=["part", "hashes", "ids", "counts"],
        )

    return run


def _gather(rows: pd.DataFrame) -> pd.DataFrame:
    """One row per document: the hashes of its repeated windows."""
    hashes, docs = _unpack(rows)
    order = np.argsort(docs, kind="stable")
    hashes, docs = hashes[order], docs[order]
    ids, starts = np.unique(docs, return_index=True)
    parts = np.split(hashes, starts[1:]) if len(ids) else []
    return pd.DataFrame({"repeat_doc": ids, "repeated": [np.unique(p).tobytes() for p in parts]})


def _remove(window: int):
    def clean(text: str | None, repeated: bytes | None) -> tuple:
        words = split_words(text)
        if repeated is None:
            return b" ".join(words).decode("utf-8", "replace"), len(words), 0, [], []
        hashes = rolling_hashes(hash_words(words), window) & _HASH_MASK
        starts = np.flatnonzero(np.isin(hashes, np.frombuffer(repeated, np.uint64)))
        edges = np.zeros(len(words) + 1, np.int64)
        edges[starts] += 1
        edges[starts + window] -= 1
        removed = np.r_[False, np.cumsum(edges[:-1]) > 0, False]
        change = np.flatnonzero(removed[1:] != removed[:-1])
        kept, at = [], 0
        for start, end in change.reshape(-1, 2).tolist():
            kept += words[at:start]
            at = end
        kept += words[at:]
        text = b" ".join(kept).decode("utf-8", "replace")
        return text, len(words), len(words) - len(kept), change[::2].tolist(), change[1::2].tolist()

    return lambda texts, repeated: map(clean, texts, repeated)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, windows_per_bucket: int = 2_000_000) -> DataFrame:
    """Per document its id, the text left, and what was removed.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A word
    is removed when a window that covers it also starts in a document with a
    smaller id.  Windows are judged on the input, so what was removed elsewhere
    still counts.

    Columns: ``doc_id``, ``kept_text`` (kept words joined by one space),
    ``n_words``, ``n_removed``, and the removed intervals as word positions in
    ``removed_from`` and ``removed_to`` (end exclusive).

    A null text has no words, and texts under ``window`` words stay whole.
    Rows that repeat a ``doc_id`` are each returned and don't remove each
    other's words.  A document without id is returned whole and removes
    nothing elsewhere.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # White space bounds the number of words from above without splitting any text.
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = max(int(size / 6 / windows_per_bucket) + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sent = docs.where("doc_id is not null and text is not null").mapInPandas(
        _send_windows(window, buckets),
        f"bucket long, {_PAIRS}, told_hashes binary, told_ids binary, told_counts binary",
    )
    repeats = (
        sent.groupBy("bucket")
        .applyInPandas(_find_repeats(buckets), f"part long, {_PAIRS}")
        .groupBy("part")
        .applyInPandas(_gather, "repeat_doc long, repeated binary")
    )
    joined = docs.join(repeats, docs.doc_id == repeats.repeat_doc, "left").select("doc_id", "text", "repeated")
    columns = {"kept_text": "string", "n_words": "long", "n_removed": "long"}
    columns |= {"removed_from": "array<long>", "removed_to": "array<long>"}
    return add_columns(joined, ["text", "repeated"], _remove(window), columns).drop("text", "repeated")
