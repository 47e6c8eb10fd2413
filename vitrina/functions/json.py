"""JSON expressions that stay inside the JVM.

Spark's JSON reader is lenient: it accepts single quotes, NaN and any text
after the first value.  The feed's record rules are stricter, so an object is
accepted only when it parses as the first element of a two-element array
whose second element is a sentinel: trailing text, a missing bracket or an
extra value all break that shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "mode": "PERMISSIVE",
}

_SENTINEL = "\u0000end-of-value"
_SENTINEL_JSON = '"\\u0000end-of-value"'


def _wrapped(col: Column) -> Column:
    return F.from_json(
        F.concat(F.lit("["), col, F.lit("," + _SENTINEL_JSON + "]")),
        "array<string>",
        STRICT,
    )


def _is_single_value(col: Column) -> Column:
    arr = _wrapped(col)
    return F.coalesce(
        (F.size(arr) == 2) & (F.try_element_at(arr, F.lit(2)) == F.lit(_SENTINEL)),
        F.lit(False),
    )


def is_json_object(col: Column) -> Column:
    """True when the text, white space around it allowed, is exactly one JSON object."""
    starts = F.coalesce(F.regexp_like(col, F.lit(r"^[ \t\r\n]*\{")), F.lit(False))
    return starts & _is_single_value(col)


def is_json_array(col: Column) -> Column:
    starts = F.coalesce(F.regexp_like(col, F.lit(r"^[ \t\r\n]*\[")), F.lit(False))
    return starts & _is_single_value(col)


def is_json(col: Column) -> Column:
    """True when the text is one JSON value of any kind."""
    return F.coalesce(col.isNotNull(), F.lit(False)) & _is_single_value(col)


def members_as_text(col: Column, names: list[str]) -> Column:
    """Struct of top-level members, each a string's content or else its compact
    JSON text; missing and JSON null give null.  A repeated member keeps its last value."""
    schema = ", ".join(f"`{n}` string" for n in names)
    return F.from_json(col, schema, STRICT)


def array_elements(col: Column) -> Column:
    """Elements of a JSON array as text: objects and arrays as compact JSON."""
    return F.from_json(col, "array<string>", STRICT)



def with_variant(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target``: the JSON text of ``source`` as a variant, null when it isn't JSON.

    A repeated member keeps its last value, as in ``members_as_text``.  The
    session setting for that is read when the column is made, so it is put back
    at once."""
    conf, key = df.sparkSession.conf, "spark.sql.variant.allowDuplicateKeys"
    before = conf.get(key)
    conf.set(key, "true")
    try:
        return df.select("*", F.try_parse_json(source).alias(target))
    finally:
        conf.set(key, before)


def string_at(variant: str, path: str) -> Column:
    """The string at a path of a variant, null when there is another type."""
    found = F.try_variant_get(variant, path, "variant")
    return F.when(F.schema_of_variant(found) == F.lit("STRING"), F.try_variant_get(variant, path, "string"))


def number_at(variant: str, path: str) -> Column:
    """The number at a path of a variant as a double, null when there is another type."""
    kind = F.schema_of_variant(F.try_variant_get(variant, path, "variant"))
    return F.when(kind.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$"), F.try_variant_get(variant, path, "double"))
