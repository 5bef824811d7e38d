"""Scalar lookups in JSON attribute text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parsed(col: Column | str) -> Column:
    """JSON text as a variant; null when it is null, invalid or followed by anything else.

    The parser stops behind the first value, so the text is parsed as the first of two members of an
    array. The second one is only reached when nothing else follows the text.
    """
    both = F.try_parse_json(F.concat(F.lit("["), _c(col), F.lit('\n,"end"]')))
    whole = ((F.try_variant_get(both, "$[1]", "string") == "end")
             & F.try_variant_get(both, "$[2]", "variant").isNull())
    return F.when(whole, F.try_variant_get(both, "$[0]", "variant"))


def is_whole_json(col: Column | str) -> Column:
    """Whether text is one valid JSON value of any size, with nothing behind it.

    Text that closes the outer list early doesn't have the two members that are counted.
    """
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), _c(col), F.lit('\n,"end"]'))) == 2, F.lit(False))


def json_value(col: Column | str, path: str) -> Column:
    """The value at ``path`` as a variant; null when the text is null, invalid or lacks the path."""
    return F.try_variant_get(parsed(col), path, "variant")


def is_scalar(value: Column) -> Column:
    """True for a JSON string, number or boolean held in a variant."""
    kind = F.schema_of_variant(value)
    return value.isNotNull() & ~F.is_variant_null(value) & ~kind.startswith("OBJECT") & ~kind.startswith("ARRAY")


def json_scalar(col: Column | str, path: str, default: str | None = "") -> Column:
    """The scalar at ``path`` as text (strings unescaped), else ``default``.

    Absent paths, JSON null, objects, arrays, null text and invalid JSON all give the default.
    """
    value = json_value(col, path)
    text = F.when(is_scalar(value), value.cast("string"))
    return F.coalesce(text, F.lit(default)) if default is not None else text


def json_state(col: Column | str, path: str) -> Column:
    """Classify the value at ``path``: null_text, invalid, absent, json_null, not_scalar, padded, scalar."""
    c = _c(col)
    doc = parsed(c)
    value = F.try_variant_get(doc, path, "variant")
    kind = F.schema_of_variant(value)
    text = value.cast("string")
    return (
        F.when(c.isNull(), "null_text")
        .when(doc.isNull(), "invalid")
        .when(value.isNull(), "absent")
        .when(F.is_variant_null(value), "json_null")
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), "not_scalar")
        .when((kind == "STRING") & (text != F.regexp_replace(text, r"^\s+|\s+$", "")), "padded")
        .otherwise("scalar")
    )
