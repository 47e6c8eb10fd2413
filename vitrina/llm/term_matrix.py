"""Documents as a sparse matrix: a row per document, a column per distinct word, cells that count.

A first pass over the texts makes the dictionary of the whole corpus.  A word's
id is its hash, which every task can compute for itself.  Only words whose hash
another word has too need an entry of their own, so ids are exact, and neither
texts nor the matrix have to meet the dictionary in a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts of about this many bytes form a shard; a longer text is a shard of its own.
SHARD_BYTES = 4 << 20
_HASH_BITS = 63

_Batches = Iterator[pa.RecordBatch]


def _shards(batches: _Batches, size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, pa.DictionaryArray]]:
    """Neighbouring documents with all their words, and the row that each word stands in."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), batch.num_rows]
        for part in (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a):
            words = pc.ascii_split_whitespace(pc.fill_null(part.column("text"), ""))
            row, words = pc.list_parent_indices(words).to_numpy(), words.flatten()
            is_word = pc.greater(pc.binary_length(words), 0)  # space at an end of the text leaves an empty piece
            yield part, row[is_word.to_numpy(zero_copy_only=False)], words.filter(is_word).dictionary_encode()


def _hashes(words: pa.Array, bits: int) -> np.ndarray:
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words))
    return (digests >> np.uint64(64 - bits)).astype(np.int64)


def corpus_dictionary(docs: DataFrame, hash_bits: int = _HASH_BITS) -> tuple[DataFrame, dict[str, int]]:
    """All distinct words of the column ``text`` as ``word`` and ``id``, and the ids that are no hashes.

    Of words with one hash, the first keeps it and the others get negative ids.
    With 63 bits, 10**10 distinct words hold about five such pairs."""

    def distinct(batches: _Batches) -> _Batches:
        for _, _, words in _shards(batches, 4 * SHARD_BYTES):  # the larger, the fewer words come more than once
            known = words.dictionary
            yield pa.RecordBatch.from_arrays([known, pa.array(_hashes(known, hash_bits))], names=["word", "id"])

    words = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(distinct, "word string, id bigint").distinct()
    clashes = [row.id for row in words.groupBy("id").count().where("count > 1").select("id").collect()]
    if not clashes:
        return words, {}
    clashing = sorted(map(tuple, words.where(F.col("id").isin(clashes)).select("id", "word").collect()))
    later = [word for _, group in groupby(clashing, lambda x: x[0]) for _, word in list(group)[1:]]
    own = {word: -k for k, word in enumerate(later, 1)}
    own_id = F.udf(own.get, "bigint")
    return words.select("word", F.coalesce(F.when(F.col("id").isin(clashes), own_id("word")), "id").alias("id")), own


def _sparse_rows(docs: DataFrame, shard_bytes: int, hash_bits: int) -> tuple[Callable[[_Batches], _Batches], DataFrame]:
    """What turns batches of ``row`` and ``text`` into shards of the matrix, and the dictionary."""
    dictionary, own_ids = corpus_dictionary(docs, hash_bits)
    clashing = pa.array(list(own_ids), pa.string())

    def count(batches: _Batches) -> _Batches:
        for part, row, words in _shards(batches, shard_bytes):
            ids, width = _hashes(words.dictionary, hash_bits), max(len(words.dictionary), 1)
            if own_ids:
                for k in np.flatnonzero(pc.is_in(words.dictionary, value_set=clashing).to_numpy(zero_copy_only=False)):
                    ids[k] = own_ids[words.dictionary[k].as_py()]
            cells, counts = np.unique(row * width + words.indices.to_numpy(), return_counts=True)
            starts = np.searchsorted(cells, np.arange(part.num_rows + 1) * width)
            buffers = (starts.astype("<i8"), ids[cells % width].astype("<i8"), counts.astype("<i4"))
            rows = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("row"))
            arrays = [rows, *(pa.array([b.tobytes()], pa.binary()) for b in buffers)]
            yield pa.RecordBatch.from_arrays(arrays, names=["rows", "starts", "columns", "counts"])

    return count, dictionary


def _with_texts(docs: DataFrame) -> tuple[DataFrame, str]:
    return docs.select("row", F.col("text").cast("string").alias("text")), docs.schema["row"].dataType.simpleString()


def term_matrix(docs: DataFrame, shard_bytes: int = SHARD_BYTES, hash_bits: int = _HASH_BITS) -> tuple[DataFrame, DataFrame]:
    """The matrix of ``docs`` in shards of compressed sparse rows, and its dictionary of ``word`` and ``id``.

    ``docs`` has a ``text`` and a struct ``row`` of what else to keep.  A shard
    has the structs of its documents in ``rows`` and three buffers of
    little-endian integers: the cells of document i are those from ``starts[i]``
    to ``starts[i + 1]`` in ``columns`` (dictionary ids) and ``counts``, 64, 64
    and 32 bits wide.  Words are runs of other than the six ASCII white-space
    characters, compared exactly.  Null and empty texts have no cells, and
    repeated rows are rows of their own."""
    count, dictionary = _sparse_rows(docs, shard_bytes, hash_bits)
    texts, row = _with_texts(docs)
    return texts.mapInArrow(count, f"rows array<{row}>, starts binary, columns binary, counts binary"), dictionary


def row_totals(docs: DataFrame, shard_bytes: int = SHARD_BYTES, hash_bits: int = _HASH_BITS) -> DataFrame:
    """Per document its struct ``row``, the sum of its matrix row (``n_words``) and how many cells it has (``n_distinct``).

    Shards are summed up where they are made, so no task holds more than one."""
    count, _ = _sparse_rows(docs, shard_bytes, hash_bits)

    def total(batches: _Batches) -> _Batches:
        for shard in count(batches):
            starts = np.frombuffer(shard.column("starts")[0].as_py(), "<i8")
            sums = np.append(0, np.cumsum(np.frombuffer(shard.column("counts")[0].as_py(), "<i4"), dtype=np.int64))
            arrays = [shard.column("rows").flatten(), pa.array(np.diff(sums[starts])), pa.array(np.diff(starts))]
            yield pa.RecordBatch.from_arrays(arrays, names=["row", "n_words", "n_distinct"])

    texts, row = _with_texts(docs)
    return texts.mapInArrow(total, f"row {row}, n_words bigint, n_distinct bigint")
