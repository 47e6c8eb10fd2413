"""The unquoted ``{k=v, k={k=v}, k=[v, v]}`` text form of the catalogue dump.

Parsing is done with higher-order functions over regex tokens, so a line
never leaves the JVM: the inside of the braces is cut into tokens
(runs of ordinary text, commas and brackets), a fold tracks the bracket
depth and splits at top-level commas, and a second fold glues a piece
without ``=`` back onto the value before it, so a description keeps its
commas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.functions.text import blank_to_null, trim_control

# Brackets that close again, nested at most once: nothing in them is at the top level.
_CLOSED = r"[{\[](?:[^{}\[\]]++|[{\[][^{}\[\]]*+[}\]])*+[}\]]"
_TOKENS = rf"[^,{{}}\[\]]+|{_CLOSED}|[,{{}}\[\]]"


def _empty() -> Column:
    return F.array().cast("array<string>")


def strip_outer(col: Column, open_char: str, close_char: str) -> Column:
    """Inside of a text wrapped in the given pair, else null."""
    ok = col.startswith(open_char) & col.endswith(close_char) & (F.length(col) >= 2)
    return F.when(ok, col.substr(F.lit(2), F.length(col) - 2))


def tokens(text: Column) -> Column:
    """Runs of ordinary text, closed brackets with their content, and single commas or brackets."""
    return F.regexp_extract_all(text, F.lit(_TOKENS), F.lit(0))


def cut_top_level(toks: Column) -> Column:
    """Pieces of a token array cut at commas outside braces and brackets;
    empty pieces are kept.  ``toks`` should be a column reference.

    A fold tracks the bracket depth and records only the positions of
    top-level commas; the pieces are then cut with ``slice`` and
    ``array_join``, so each character is copied once."""
    init = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("i"), F.array().cast("array<int>").alias("cuts"))

    def step(acc, t):
        i = acc["i"] + 1
        cut = (t == F.lit(",")) & (acc["depth"] == 0)
        depth = (
            F.when(t.isin("{", "["), acc["depth"] + 1)
            .when(t.isin("}", "]"), F.greatest(acc["depth"] - 1, F.lit(0)))
            .otherwise(acc["depth"])
        )
        cuts = F.when(cut, F.concat(acc["cuts"], F.array(i))).otherwise(acc["cuts"])
        return F.struct(depth.alias("depth"), i.alias("i"), cuts.alias("cuts"))

    def pieces(acc):
        starts = F.concat(F.array(F.lit(0)), acc["cuts"])
        return F.transform(
            starts,
            lambda s, k: F.array_join(
                F.slice(toks, s + 1, F.coalesce(F.try_element_at(acc["cuts"], k + 1), F.size(toks) + 1) - s - 1), ""
            ),
        )

    return F.aggregate(toks, init, step, pieces)


def member_starts(pieces: Column) -> Column:
    """struct(pieces, starts): the 1-based positions of the pieces that hold
    ``=``, where members start.  ``pieces`` should be a column reference."""
    n = F.size(pieces)
    starts = F.filter(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda j: F.instr(F.element_at(pieces, j), "=") > 0)
    starts = F.when(n == 0, F.array().cast("array<int>")).otherwise(starts)
    return F.struct(pieces.alias("pieces"), starts.alias("starts"))


def glue_members(marked: Column) -> Column:
    """Member texts: each starting piece joined by commas with the pieces up
    to the next start, so a piece without ``=`` joins the value before it;
    leading pieces without ``=`` are dropped."""
    pieces, starts = marked["pieces"], marked["starts"]
    n = F.size(pieces)
    return F.transform(
        starts,
        lambda s, k: F.array_join(F.slice(pieces, s, F.coalesce(F.try_element_at(starts, k + 2), n + 1) - s), ","),
    )


def to_pairs(members: Column) -> Column:
    """struct(name, value, pos) per member text: split at the first ``=``,
    both sides trimmed, an empty value null."""
    return F.transform(
        members,
        lambda p, i: F.struct(
            trim_control(F.substring_index(p, "=", 1)).alias("name"),
            blank_to_null(trim_control(p.substr(F.instr(p, "=") + 1, F.length(p)))).alias("value"),
            i.alias("pos"),
        ),
    )


def last_wins(pairs: Column) -> Column:
    """Keep only the last occurrence of each name.  ``pairs`` should be a
    column reference: it is scanned once per element."""
    return F.filter(
        pairs,
        lambda m: ~F.exists(pairs, lambda o: (o["name"] == m["name"]) & (o["pos"] > m["pos"])),
    )


def pairs_to_map(pairs: Column) -> Column:
    return F.map_from_arrays(F.transform(pairs, lambda m: m["name"]), F.transform(pairs, lambda m: m["value"]))


def _staged(df: DataFrame, target: str, first: Column, *steps) -> DataFrame:
    """Add ``target`` by applying ``steps`` one column at a time.

    Every intermediate array is its own column, so a step that reads its
    input several times (inside lambdas) reads a computed value instead of
    recomputing the step before it."""
    names = [f"_{target}_{i}" for i in range(len(steps))]
    df = df.withColumn(names[0], first)
    for i, step in enumerate(steps):
        out = target if i == len(steps) - 1 else names[i + 1]
        df = df.withColumn(out, step(F.col(names[i])))
    return df.drop(*names)


def with_members(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target``: the last-wins members (name, value, pos) of the
    ``{...}`` inside held in ``source``."""
    return _staged(df, target, tokens(F.col(source)), cut_top_level, member_starts, glue_members, to_pairs, last_wins)


def with_kv_map(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target``: map of member name to raw value text of ``source``."""
    return _staged(
        df, target, tokens(F.col(source)), cut_top_level, member_starts, glue_members, to_pairs, last_wins, pairs_to_map
    )


def with_list_items(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target``: items of a ``[a, b]`` text split at top-level commas and
    trimmed; ``[]``, a missing value or a non-list give an empty list."""
    inner = trim_control(strip_outer(F.col(source), "[", "]"))
    inner_col = f"_{target}_inner"
    df = df.withColumn(inner_col, inner)

    def items(pieces):
        trimmed = F.transform(pieces, lambda x: trim_control(x))
        empty = F.col(inner_col).isNull() | (F.col(inner_col) == F.lit(""))
        return F.when(empty, _empty()).otherwise(trimmed)

    return _staged(df, target, tokens(F.col(inner_col)), cut_top_level, items).drop(inner_col)


# ---------------------------------------------------------------- writing

# JSON tokens: a string with escapes, a structural character, or a bare
# literal (number, true, false, null).  Possessive runs keep the regex from
# recursing once per character on long strings.
_JSON_TOKENS = r'"(?:[^"\\]++|\\.)*+"|[{}\[\]:,]|[^{}\[\]:,\s"]++'


def json_to_kv(col: Column) -> Column:
    """Render a JSON value in the dump form: members as ``name=value`` joined
    by ``, ``, arrays as ``[a, b]``, strings raw without quotes or escapes,
    null, true and false as words.  Member order is kept."""
    toks = F.regexp_extract_all(col, F.lit(_JSON_TOKENS), F.lit(0))
    rendered = F.transform(
        toks,
        lambda t: F.when(t.startswith('"'), F.try_element_at(F.from_json(F.concat(F.lit("["), t, F.lit("]")), "array<string>"), F.lit(1)))
        .when(t == F.lit(":"), F.lit("="))
        .when(t == F.lit(","), F.lit(", "))
        .otherwise(t),
    )
    return F.array_join(rendered, "")
