import random
import zlib
from collections import Counter, defaultdict

from vitrina.llm.shards import shard_documents

SCHEMA = "doc_id long, text string, lang string, source string, size string, unit int"


def check(rows, docs, shards, slack):
    assert Counter((r.doc_id, r.text_crc32, r.size) for r in rows) == Counter(
        (d[0], zlib.crc32((d[1] or "").encode()), len((d[1] or "").encode()) + 16) for d in docs
    )
    slots, size = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        size[r.shard] += r.size
    assert set(slots) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(size.values()) / shards
    assert all(abs(size[k] - mean) <= slack * mean for k in range(shards)), size
    return size


def test_even_bytes_with_a_hot_source_and_hot_copies(spark):
    rng = random.Random(5)
    copy = "same text é " * 20
    docs = []
    for i in range(6000):
        text = copy if i % 3 == 0 else "x" * int(rng.lognormvariate(5, 1)) + str(i // 2)
        docs.append((i, text, rng.choice(["en", "de", None]), "hot" if i % 2 else f"s{i % 20}", None, 0))
    docs += [(i, None, None, None, "1", 1) for i in range(6000, 6010)] + [docs[1]] * 3 + [(None, "y", "en", "s", "", 2)]
    rows = shard_documents(spark.createDataFrame(docs, SCHEMA), 13).collect()
    check(rows, docs, 13, 0.05)
    together = defaultdict(set)
    for r in rows:
        together[r.text_crc32].add(r.shard)
    del together[zlib.crc32(copy.encode())]
    assert all(len(s) == 1 for s in together.values())


def test_fewer_documents_than_shards_and_none(spark):
    docs = [(1, "a", "en", "s", "", 0), (2, None, None, None, None, None)]
    frame = spark.createDataFrame(docs, SCHEMA)
    check(shard_documents(frame, 40).collect(), docs, 40, 100)
    check(shard_documents(frame, 1).collect(), docs, 1, 0)
    assert shard_documents(frame.limit(0), 40).count() == 0
