"""Secrets and personal data.  All credentials, cards, accounts and people here are made up for the tests."""

import random
import re
import time

import pytest

from vitrina.llm.private_data import find_private_data, luhn, private_data_in
from vitrina.llm.secrets import find_secrets, mask_secrets, secrets_in


def spans(found, *kinds):
    return [(s["kind"], s["start"], s["end"]) for s in found if not kinds or s["kind"] in kinds]


def plain_secrets(text):
    out = []
    pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for m in re.finditer(pattern, text, re.I | re.A):
        if len(m[2]) >= 12:
            out.append(("assign", *m.span()))
    out += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    out += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(out, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


def plain_private_data(text):
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(x) <= 255 for x in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append(("phone", *m.span()))
    return sorted(out, key=lambda s: (s[1], ("email", "ip", "card", "phone").index(s[0])))


SECRET_PIECES = [
    "password", "Token", "api_key", "apikey", "secret", "=", ":", '"', "'", " ", "  ", "AKIA", "ABCDEFG0123456", "0123456789abcdef",
    "deadbeef", "x", "-", "é", "\n", "=longenough123", "ſecret", "aB3+/_.=-",
]
PRIVATE_PIECES = [
    "@", "a.b", "mail.example", ".com", "_x", "-", " ", "+", "4539", "1488", "0343", "6467", "1", "25", "256", ".", "(", ")", "é",
    "00012", "+1 (555) 010-9999", "192.168.0.1", "a@b.co", "\n",
]


@pytest.mark.parametrize("seed", range(3))
def test_fixed_kinds_equal_the_plain_patterns(seed):
    rng = random.Random(seed)
    for _ in range(3000):
        text = "".join(rng.choices(SECRET_PIECES, k=rng.randrange(1, 25)))
        assert spans(secrets_in(text), "assign", "access", "hex") == plain_secrets(text), text
        text = "".join(rng.choices(PRIVATE_PIECES, k=rng.randrange(1, 25)))
        assert spans(private_data_in(text), "email", "ip", "card", "phone") == plain_private_data(text), text


@pytest.mark.parametrize(
    "text",
    [
        'db_pwd = "Tr0ub4dor&3"',
        '{"dbCredentials": "hunter2-hunter2"}',
        "export PRIVATE_KEY='k9#mQ2vX!'",
        'x = "Zq8$kd02Lm"\nself.passphrase = x',
        'part = "Zq8$kd02Lm"\nwhole = part\nmy_pwd = whole',
        "auth_pwd: str = 'Zq8$kd02Lm'",
        "pwd_old => 'Zq8$kd02Lm'",
    ],
)
def test_literals_of_telling_names(text):
    assert len(spans(secrets_in(text), "literal")) == 1


@pytest.mark.parametrize("text", ['color = "Zq8$kd02Lm"', 'pwd = "changeme1"', "the pwd: none", 'x = y\ny = x\npwd = x', "a: b"])
def test_other_literals_are_left_alone(text):
    assert secrets_in(text) == []


def test_checksums_and_context():
    assert spans(private_data_in("IBAN GB82 WEST 1234 5698 7654 32.")) == [("account", 5, 32)]
    assert private_data_in("IBAN GB83 WEST 1234 5698 7654 32.") == []
    assert spans(private_data_in("+1 (269) 555-3296 4539148803436467"))[-1] == ("card_number", 18, 34)
    with_word, without = (private_data_in(f"{w} 4539148803436467")[0]["score"] for w in ("visa", "zzz"))
    assert with_word > without


@pytest.mark.parametrize(
    "text, accounts",
    [
        ("DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", [(0, 27)]),
        ("DE89370400440532013000 12 EUR", [(0, 22)]),
        ("DE89 3704 0044 0532 0130 00 GB82 WEST 1234 5698 7654 32", [(0, 27), (28, 55)]),
        ("REF0 AB12 GB82 WEST 1234 5698 7654 32 EUR", [(10, 37)]),
    ],
)
def test_accounts_end_before_other_capitals_and_numbers(text, accounts):
    assert spans(private_data_in(text), "account") == [("account", *a) for a in accounts]


@pytest.mark.parametrize(
    "text, cards",
    [
        ("4111 1111 1111 1111 12/27", [(0, 19)]),
        ("4111111111111111 12/27", [(0, 16)]),
        ("3782-822463-10005 1234", [(0, 17)]),
        ("07 4111 1111 1111 1111 123 5500 0000 0000 0004", [(3, 22), (27, 46)]),
        ("1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16 17 18 19 20", []),
        ("4111 1111 1111 1112 12/27", []),
    ],
)
def test_cards_beside_other_numbers(text, cards):
    assert spans(private_data_in(text), "card", "card_number") == [("card_number", *c) for c in cards]


def test_long_texts_take_linear_time():
    for piece in ("a", "1", "a.", "1.", "+1", "password ", "x=", "@", "'", 'k="'):
        text = piece * (400_000 // len(piece))
        secrets_in(text)
        private_data_in(text)


ROWS = [(1, "token=abcdefabcdefabcdef", 24, "x"), (None, None, None, None), (2, "", 0, "y"), (2, "", 0, "y"), (3, "clean", 5, None)]


def test_whole_tables(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, n_chars long, spans string")
    for find in (find_secrets, find_private_data):
        found = find(docs)
        assert found.columns == ["doc_id", "text", "spans"] and found.count() == 5
        assert find(docs.limit(0)).count() == 0


def test_masking_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, n_chars long, changed string")
    got = mask_secrets(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([(1, "[secret]", 8, "x"), *ROWS[1:]], key=repr)


def test_long_runs_of_numbers_take_linear_time():
    start = time.process_time()
    assert private_data_in("1 " * 500_000) == []
    assert time.process_time() - start < 10
