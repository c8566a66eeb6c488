"""Strict JSON parsing on top of Spark's VARIANT type.

``try_parse_json`` already rejects single quotes, comments, ``NaN``, leading
zeros and raw control characters, and with
``spark.sql.variant.allowDuplicateKeys`` a repeated key keeps its last value.
The one leniency left is that text after the first complete value is ignored.
:func:`strict_json` closes it by parsing ``[<text>, "<hash of text>"]`` and
requiring exactly two elements with the hash second: trailing text either
breaks the parse or changes the element count, and a text cannot contain its
own hash by accident.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# JSON white space (RFC 8259): space, tab, line feed, carriage return.
JSON_WS = "[ \\t\\n\\r]"


def enable_last_key_wins(spark: SparkSession) -> None:
    """Make a repeated object key keep its last value instead of failing the parse."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def strict_json(text: Column) -> Column:
    """VARIANT of ``text`` when it is one strict JSON value, else null (single expression form)."""
    tag = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), tag, F.lit('"]')))
    ok = (F.try_variant_get(wrapped, "$[1]", "string") == tag) & F.variant_get(wrapped, "$[2]", "variant").isNull()
    return F.when(ok, F.variant_get(wrapped, "$[0]", "variant"))


def with_strict_json(df: DataFrame, text_col: str, out_col: str, path: str, target_type: str) -> DataFrame:
    """Add ``out_col`` = ``try_variant_get(strict_json(text), path, target_type)``.

    The parse is its own projection and is referenced, not repeated, by the
    checks that follow, so every text is parsed exactly once.
    """
    keep = [F.col(c) for c in df.columns]
    tag = F.xxhash64(F.col(text_col)).cast("string")
    staged = df.select(*keep, tag.alias("_jtag")).select(
        *keep,
        "_jtag",
        F.try_parse_json(F.concat(F.lit("["), F.col(text_col), F.lit(',"'), F.col("_jtag"), F.lit('"]'))).alias(
            "_jw"
        ),
    )
    w = F.col("_jw")
    ok = (F.try_variant_get(w, "$[1]", "string") == F.col("_jtag")) & F.variant_get(w, "$[2]", "variant").isNull()
    inner = "$[0]" + path.removeprefix("$")
    return staged.select(*keep, F.when(ok, F.try_variant_get(w, inner, target_type)).alias(out_col))


def starts_with_array_of_object(text: Column) -> Column:
    """True when valid JSON ``text`` is an array whose first element is an object."""
    return text.rlike(f"^{JSON_WS}*\\[{JSON_WS}*\\{{")


def json_type(v: Column) -> Column:
    """Coarse JSON type of a VARIANT value: object, array, string, number, boolean or null.

    SQL null (the key is absent) stays null.
    """
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .otherwise("number")
    )


def json_int(v: Column, vtype: Column) -> Column:
    """Integer value of a JSON value as a Python client's ``int()`` would give it.

    Numbers are truncated toward zero, ``true``/``false`` give 1/0, strings must be
    an optionally signed run of decimal digits with optional white space around
    it; everything else (null, objects, other text, values beyond 32 bits) is null.
    """
    from linkwatch.functions.text import int_from_text

    as_double = F.try_variant_get(v, "$", "double")
    return (
        F.when(vtype == "number", as_double.try_cast("int"))
        .when(vtype == "boolean", F.try_variant_get(v, "$", "boolean").cast("int"))
        .when(vtype == "string", int_from_text(F.try_variant_get(v, "$", "string")))
    )
