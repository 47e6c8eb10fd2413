import os
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pytest

from vitrina.llm.packing import _word_ids, best_fit, pack_documents


def plain_best_fit(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        at = bisect_left(rooms, length)
        room = rooms.pop(at) if at < len(rooms) else capacity
        insort(rooms, room - length)
    return sorted(rooms)


@pytest.mark.parametrize("seed", range(30))
def test_counted_packing_equals_one_by_one(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 64, 100])
    lengths = [min(capacity, 1 + int(rng.expovariate(5 / capacity))) for _ in range(rng.randrange(0, 800))]
    runs = sorted(best_fit(Counter(lengths), capacity))
    used = defaultdict(list)
    for (length, first, sequence, each, offset), after in zip(runs, [*runs[1:], (0,) * 5]):
        upto = after[1] if after[0] == length else Counter(lengths)[length]
        for k in range(upto - first):
            used[sequence + k // each].append((offset + k % each * length, length))
    rooms = []
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        rooms.append(capacity - end)
    assert sorted(rooms) == plain_best_fit(lengths, capacity)


def test_documents_can_be_read_back(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(2)
    pieces = ["The", "don't", "straße", "x y", "é", "ΟΔΟΣ", "a b", "12,5", "…", "<|endoftext|>", "日本", "́", "a\x1cb\x1f"]
    texts = {i: "".join(rng.choice(pieces) + rng.choice([" ", "", "\n", "\t "]) for _ in range(rng.randrange(60))) for i in range(80)}
    texts |= {100: "a b " * 900, 101: None, 102: "", 103: "word " * 127, 104: "word " * 128}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, piece string")
    rows = pack_documents(docs, capacity=128, keep_ids=True).collect()
    back = defaultdict(bytes)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(back[r.doc_id]) // 4 and r.length == len(r.ids) // 4 and r.ids_crc32 == zlib.crc32(r.ids)
        back[r.doc_id] += r.ids
    for i, text in texts.items():
        assert np.frombuffer(back[i], "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 128
    assert len(sequences) == len(plain_best_fit([r.length for r in rows], 128))


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    rows = pack_documents(docs, capacity=3).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == 3
    assert pack_documents(docs.limit(0)).count() == 0


def test_word_ids_equal_the_tokenizers():
    """Words made up of letters, marks and digits of many scripts, in either case."""
    ids = _word_ids(None)
    scripts = ("abcxyz", "ABCİIŞĞ", "äöüßéñçÅ", "ёйЖд", "αάΣς", "कखडढ़ड़़ि", "한국어", "日本語", "שָלום", "e\u0301o\u0308\u0307", "019", "٣٤", "ǅﬁ")
    marks, rng = ".,!?:;)\"'-_$…", random.Random(4)
    words = ["VERGİSİ,", "BELEDİYESİ.", "पढ़.", "लड़,", "İ", "i\u0307."]
    for _ in range(20_000):
        letters = "".join(rng.choices(rng.choice(scripts), k=rng.randrange(1, 6)))
        words.append(letters + "".join(rng.choices(marks, k=rng.choice((0, 0, 1, 2)))) + rng.choice(("", "", letters[:2])))
    assert [w for w in words if ids[w] != ids.encoded(w)] == []
