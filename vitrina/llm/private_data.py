"""Personal data in texts: mail and network addresses, payment cards, phones, bank accounts.

Patterns propose spans.  Checksums confirm those kinds that have one: Luhn
for cards, the remainder by 97 for bank accounts.  Words shortly before a span
move its score up or down.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from vitrina.llm.spans import Span, apart, find_spans, ordered

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "card_number", "phone_number")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Looks ahead only, so that an account is also found within the run of a failed one.
_ACCOUNT = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})(?![A-Za-z0-9]))")
_LEAST_ACCOUNT = 15
_ACCOUNT_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
#: First digits of the payment card issuers.
_ISSUER = re.compile("2[2-7]|[3-6]|8[12]|9792")
_PHONE_NUMBER = re.compile(r"\+[0-9]{1,3}[\x20.-]?\(?[0-9]{2,4}\)?[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}(?![0-9])")

#: Words that speak for or against a kind when they stand just before it.
_FOR = {
    "email": "mail contact write",
    "ip": "ip host server address client login",
    "card": "card visa mastercard amex credit debit payment",
    "phone": "phone tel call mobile fax whatsapp contact",
    "account": "iban account bank transfer",
}
_AGAINST = {"ip": "version release build section", "card": "order isbn serial id tracking", "phone": "size score"}
_CONTEXT = 40
_LEAST_SCORE = 0.5


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international bank account number has the right check digits."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Found from each @ outwards, so that long runs without one cost nothing."""
    free = 0
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Accounts end where their country's length says, or else with the run of capitals and digits.

    Where the length isn't known, each end of a word in the run is tried."""
    free = 0
    for m in _ACCOUNT.finditer(text):
        if m.start() < free:
            continue
        length = _ACCOUNT_LENGTHS.get(m[1][:2])
        tries = [(word.end(), m[1][: word.end()].replace(" ", "")) for word in re.finditer("[A-Z0-9]+", m[1])]
        tries = [t for t in tries if len(t[1]) >= _LEAST_ACCOUNT and (length in (None, len(t[1])) or t[0] == len(m[1]))]
        for end, account in sorted(tries, key=lambda t: (len(t[1]) != length, -t[0])):
            if mod97(account):
                free = m.start() + end
                yield m.start(), free
                break


def _cards_within(run: str) -> Iterator[tuple[int, int]]:
    """Card numbers that stand beside other numbers, such as a date of expiry, in a run of digits.

    A number of 13 to 19 digits is whole groups of the run.  Where it is several,
    it starts as an issuer's cards do, and all but the last have four digits or
    more, as on cards; any table of small numbers would hold some otherwise."""
    groups = [m.span() for m in re.finditer("[0-9]+", run)]
    free = 0
    for k, (start, _) in enumerate(groups):
        if start < free:
            continue
        digits = ""
        for first, end in groups[k : k + 19]:
            if len(digits) + end - first > 19:
                break
            digits += run[first:end]
            if len(digits) >= 13 and (first == start or _ISSUER.match(digits)) and luhn(digits):
                free = end
                yield start, end
                break
            if end - first < 4:
                break


def _score(text: str, kind: str, start: int, score: float) -> float:
    before = set(re.findall("[a-z]+", text[max(0, start - _CONTEXT) : start].lower()))
    if not before.isdisjoint(_FOR.get(kind, "").split()):
        score += 0.2
    if not before.isdisjoint(_AGAINST.get(kind, "").split()):
        score -= 0.3
    return round(min(1.0, max(0.0, score)), 3)


def private_data_in(text: str) -> list[dict]:
    """All spans of a text by start.

    Spans of the first four kinds are always listed, with their score.  Bank
    accounts, and card and phone numbers that stand against other digits and so
    escape the wide patterns, are listed from a score of 0.5."""
    spans: list[Span] = []
    if "@" in text:
        spans += [("email", start, end, _score(text, "email", start, 0.8)) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
            spans.append(("ip", *m.span(), _score(text, "ip", m.start(), 0.6)))
    runs = [(m, _digits(m[0])) for m in _CARD.finditer(text) if m.end() - m.start() >= 12]
    cards = {m.start() for m, d in runs if 12 <= len(d) <= 19 and luhn(d)}
    spans += [("card", *m.span(), _score(text, "card", m.start(), 0.8)) for m, _ in runs if m.start() in cards]
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                spans.append(("phone", *m.span(), _score(text, "phone", m.start(), 0.6)))
    more = [("account", "account", span, 0.8) for span in _accounts(text)]
    for m, d in runs:
        if len(d) > 13 and m.start() not in cards:
            more += [("card_number", "card", (m.start() + a, m.start() + b), 0.7) for a, b in _cards_within(m[0])]
    if "+" in text:
        more += [("phone_number", "phone", m.span(), 0.6) for m in _PHONE_NUMBER.finditer(text)]
    scored = [(kind, *span, _score(text, context, span[0], score)) for kind, context, span, score in more]
    return ordered(spans + apart((s for s in scored if s[3] >= _LEAST_SCORE), spans), KINDS)


def find_private_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``spans`` (kind, start, end, score) of every document.

    Works on whole texts of any length.  A null or empty text has no spans;
    repeated rows and null ids are returned as they are."""
    return find_spans(docs, private_data_in)
