"""Packing tokenized documents into sequences of bounded length, best fit decreasing.

Pieces go by falling length, each into the open sequence that it fills most
tightly, which a segment tree over the remaining capacities finds in
logarithmic time.  Pieces of one length are alike, so the packing is decided on
the number of pieces per length: Spark counts them, the driver packs at most
one entry per length, and every piece then finds its place by its number among
those of its length.  The driver's work doesn't depend on the number of
documents, and the packing is that of one global run.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from string import punctuation
from unicodedata import is_normalized, normalize

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.batches import ID_PIECES, add_columns
from vitrina.llm.lineage import stored
from vitrina.llm.numbering import numbered

END_ID = 0
_CACHED_WORDS = 300_000
_TEXTS_AT_ONCE = 500
#: Punctuation but for the apostrophe, which may start an ending such as 's.
_MARKS = punctuation.replace("'", "")


#: Byte-level tokenizers write bytes that aren't printable as the characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARACTERS = {b: 256 + k for k, b in enumerate(sorted(set(range(256)) - _PRINTABLE))}


class _WordIds(dict):
    """The ids of a white-space delimited word as little-endian 32-bit numbers.

    The tokenizer splits at white space before anything else, so the ids of a
    text are those of its words, and common words are tokenized once.  Where
    the tokenizer also ignores case and parts letters from punctuation, new
    words are put together from known ones, and plain words skip the steps that
    would not change them."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.path = path
        self.tokenizer = Tokenizer.from_file(path)
        self.parted = self.encoded("Wording,.") == self.encoded("wording") + self.encoded(",.")
        self.parted &= all(self.encoded(word) == self.plain(word) for word in ("wording", "größer", "données"))

    def encoded(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def plain(self, word: str) -> bytes:
        """The ids of a word that is all small letters in their composed form."""
        characters = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        return np.array([token.id for token in self.tokenizer.model.tokenize(characters)], dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        letters = word.rstrip(_MARKS) if self.parted else ""
        # In small letters some end in a combining mark, which the tokenizer takes together with punctuation.
        if letters != word and letters.isalpha() and normalize("NFC", letters.lower()).isalpha():
            value = self[letters] + self[word[len(letters) :]]
        elif letters.isalpha() and word == word.lower() and is_normalized("NFC", word):
            value = self.plain(word)
        elif letters.isascii() and letters.isalpha():
            value = self[word.lower()]
        else:
            value = self.encoded(word)
        self[word] = value
        return value


_loaded: list[_WordIds] = []


def _word_ids(path: str | None) -> _WordIds:
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    if not _loaded or _loaded[0].path != path:
        _loaded[:] = [_WordIds(path)]
    return _loaded[0]


class _Capacities:
    """A segment tree over capacities that tells the smallest open one of at least a given size."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.open = [False] * (2 * self.leaves)

    def set(self, capacity: int, is_open: bool) -> None:
        node = self.leaves + capacity
        self.open[node] = is_open
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def tightest(self, size: int) -> int | None:
        node = self.leaves + size
        if self.open[node]:
            return size
        while node > 1 and (node % 2 or not self.open[node + 1]):
            node //= 2
        if node <= 1:
            return None
        node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit(counts: dict[int, int], capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pack ``counts[length]`` pieces of each length; yields runs of placed pieces.

    A run (length, first, sequence, each, offset) says that the pieces of that
    length from number ``first`` on fill sequences from ``sequence`` on, ``each``
    of them side by side in one sequence, starting at ``offset``."""
    tree, unused = _Capacities(capacity), 0
    free: dict[int, list[tuple[int, int]]] = {}

    def give_back(room: int, sequence: int, n: int) -> None:
        if room and n:
            free.setdefault(room, []).append((sequence, n))
            tree.set(room, True)

    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, sequence, n = capacity, unused, left
            else:
                sequence, n = free[room].pop()
                if not free[room]:
                    tree.set(room, False)
            each = room // length
            full = min(n, left // each)
            rest = left - full * each if full < n else 0
            yield length, first, sequence, each, capacity - room
            used = full + bool(rest)
            give_back(room - each * length, sequence, full)
            if rest:
                give_back(room - rest * length, sequence + full, 1)
            if room == capacity:
                unused += used
            else:
                give_back(room, sequence + used, n - used)
            first += full * each + rest
            left -= full * each + rest


def _tokenize(path: str | None, capacity: int, keep_ids: bool):
    def run(texts):
        word_ids = _word_ids(path)
        end, step = np.array([END_ID], "<u4").tobytes(), 4 * capacity
        for text in texts:
            text = text or ""
            # Python splits at four separators that are no white space to tokenizers; such a text stays whole.
            words = [text] if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()
            data = b"".join(map(word_ids.__getitem__, words)) + end
            pieces = [data[at : at + step] for at in range(0, len(data), step)]
            yield len(data) // 4, [(zlib.crc32(p), p if keep_ids else None) for p in pieces]

    return run


def pack_documents(
    docs: DataFrame, capacity: int = 2048, tokenizer_path: str | None = None, keep_ids: bool = False
) -> DataFrame:
    """Where each piece of each document goes.

    ``docs`` needs ``doc_id`` and ``text``.  A document is its ids followed by
    an end id; only one longer than ``capacity`` is cut, into full pieces and a
    last shorter one.  Columns: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id``, ``offset``, and with ``keep_ids`` the ids
    themselves in ``ids`` (little-endian 32-bit numbers).

    A null or empty text is the end id alone.  Rows that repeat an id are packed
    one by one.  ``tokenizer_path`` defaults to the word tokenizer in the folder
    that TOKENIZER_DIR names where the code runs; another tokenizer must not
    let words reach across white space."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    made = {"n_ids": "long", "pieces": ID_PIECES}
    found = add_columns(docs, ["text"], _tokenize(tokenizer_path, capacity, keep_ids), made, _TEXTS_AT_ONCE)
    pieces = found.select("doc_id", "n_ids", F.posexplode("pieces").alias("piece", "ids"))
    start = F.col("piece").cast("long") * capacity
    pieces = pieces.select(
        "doc_id",
        "piece",
        start.alias("start"),
        F.least(F.lit(capacity), F.col("n_ids") - start).cast("long").alias("length"),
        "ids.ids_crc32",
        *(["ids.ids"] if keep_ids else []),
    )
    pieces = stored(pieces)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = np.array(list(best_fit(counts, capacity)), dtype=np.int64).reshape(-1, 5)
    places = spark.sparkContext.broadcast(runs[np.lexsort((runs[:, 1], runs[:, 0]))])

    # A column function, so that only these two columns and not the ids pass through Python.
    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        runs = places.value
        key = lambda length, number: length.astype(np.int64) * 2**50 + number
        lengths, numbers = np.array(lengths, np.int64), np.array(numbers, np.int64)
        at = np.searchsorted(key(runs[:, 0], runs[:, 1]), key(lengths, numbers), side="right") - 1
        _, first, sequence, each, offset = runs[at].T
        along, within = np.divmod(numbers - first, each)
        return pd.DataFrame({"sequence_id": sequence + along, "offset": offset + within * lengths})

    ranked = numbered(pieces, "length", ["doc_id", "piece", "ids_crc32"], "number")
    placed = ranked.withColumn("place", place("length", "number"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"]
    return placed.select(*columns, *(["ids"] if keep_ids else []))
