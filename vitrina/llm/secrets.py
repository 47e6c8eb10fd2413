"""Secrets in source code, configuration and prose.

Fixed patterns find assignments to telling names, cloud access keys and long
hexadecimal runs.  An assignment-aware lexer adds what they miss: it reads
name-literal pairs in the common syntaxes (``name = "x"``, ``"name": "x"``,
``NAME=x``, ``name: str = 'x'``, ``name => 'x'``), follows names assigned to
other names back to the literal, and scores each literal by the most telling
name that it reaches.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.batches import add_columns
from vitrina.llm.spans import Span, apart, find_spans, masked, ordered

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "literal")

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# A run that is too short holds no longer one, so the least length can be part of these two patterns.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_PAIR = re.compile(
    r"""(?<![\w$.-])(?P<name>[A-Za-z_][\w.-]*+)["'\]]?+
    (?:[ \t]*+:[ \t]*+[A-Za-z_][\w.\[\]|]*+(?=[ \t]*+=))?+      # a type between name and value
    [ \t]*+(?::=|=>|=(?!=)|:(?![:/]))[ \t]*+
    (?:[rbfu]?"(?P<double>(?:[^"\\\n]|\\.)*+)"
      |[rbfu]?'(?P<single>(?:[^'\\\n]|\\.)*+)'
      |\$\{?(?P<variable>\w++)\}?
      |(?P<bare>[^\s"'`,;(){}\[\]<>]++))""",
    re.X,
)
#: How telling a word, or a pair of words, of a target's name is.
_NAMES = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "secret": 1.0, "apikey": 1.0, "api key": 1.0,
    "private key": 1.0, "access key": 1.0, "secret key": 1.0, "encryption key": 1.0, "token": 0.9, "pwd": 0.9,
    "credential": 0.9, "credentials": 0.9, "auth": 0.7, "authorization": 0.7, "signature": 0.6,
}
_PLACEHOLDER = re.compile(r"(?i)example|change_?me|placeholder|your[_-]|xxxx|\*\*\*|<.*>|^(?:none|null|true|false|test)$")
_LEAST_SCORE = 0.6


def _telling(name: str) -> float:
    words = re.sub(r"(?<=[a-z0-9])(?=[A-Z])|[^A-Za-z0-9]+", " ", name).lower().split()
    return max((_NAMES.get(x, 0.0) for x in [*words, *map(" ".join, zip(words, words[1:]))]), default=0.0)


def _random_looking(literal: str, quoted: bool) -> float:
    """From 0 for words and placeholders to 1 for long mixed strings."""
    if len(literal) < 6 or " " in literal or _PLACEHOLDER.search(literal):
        return 0.0
    kinds = sum(bool(re.search(x, literal)) for x in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    if kinds == 1 or not quoted and not re.search("[0-9]", literal):
        return 0.0
    return min(1.0, len(set(literal)) / 8) * min(1.0, 0.5 + len(literal) / 24)


def _literals(text: str) -> list[Span]:
    """Literals whose own name, or a name that they are passed on to, is telling."""
    values: dict[str, tuple[int, int, bool]] = {}
    telling: dict[tuple[int, int, bool], float] = {}
    for m in _PAIR.finditer(text):
        kind = m.lastgroup
        source = m[kind].removeprefix("self.") if kind in ("variable", "bare") else ""
        if kind == "variable" and source not in values:
            continue
        value = values.get(source, (*m.span(kind), kind != "bare"))
        values[m["name"].removeprefix("self.")] = value
        telling[value] = max(telling.get(value, 0.0), _telling(m["name"]))
    found = []
    for (start, end, quoted), weight in telling.items():
        if weight and (score := weight * _random_looking(text[start:end], quoted)) >= _LEAST_SCORE:
            found.append(("literal", start, end, round(score, 3)))
    return found


def secrets_in(text: str) -> list[dict]:
    """All spans of a text by start; a literal that a fixed pattern covers isn't listed again."""
    spans: list[Span] = []
    assigned = "=" in text or ":" in text
    if assigned:
        spans += [("assign", *m.span(), 1.0) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        spans += [("access", *m.span(), 1.0) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span(), 0.6) for m in _HEX.finditer(text)]
    if assigned:
        spans += apart(_literals(text), spans)
    return ordered(spans, KINDS)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``spans`` (kind, start, end, score) of every document.

    Works on whole texts of any length.  A null or empty text has no spans;
    repeated rows and null ids are returned as they are."""
    return find_spans(docs, secrets_in)


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; all rows and columns stay.

    ``n_chars``, where there is such a column, is set to the new length of
    the texts that changed."""
    rows = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"))

    def mask_all(texts):
        for text in texts:
            spans = secrets_in(text) if text else []
            yield (masked(text, spans, mask) if spans else None,)

    rows = add_columns(rows, ["text"], mask_all, {"changed": "string"})
    made = {"text": F.coalesce("changed", "row.text")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        made["n_chars"] = F.when(F.col("changed").isNull(), F.col("row.n_chars")).otherwise(F.length("changed").cast(kind))
    return rows.select(*(made.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
