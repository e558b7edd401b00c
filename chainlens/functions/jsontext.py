"""Strict tests on JSON text, which Spark's own parser reads leniently."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_object(text: Column) -> Column:
    """True if the text is exactly one JSON object, with nothing before or after it; never null."""
    # Put before a mark in an array, the text is one whole value only if the mark is the array's second item.
    mark = F.xxhash64(text).cast("string")
    marked = F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]'))
    return F.coalesce((F.get_json_object(marked, "$[1]") == mark) & F.json_object_keys(text).isNotNull(), F.lit(False))


def field_has_type(text: Column, field: str, type_name: str) -> Column:
    """True if the field is there as a JSON string (for ``string``) or number (for any other type); never null."""
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), f"$.{field}", "variant"))
    pattern = "^STRING" if type_name == "string" else "^(BIGINT|DECIMAL|DOUBLE|FLOAT)"
    return F.coalesce(kind.rlike(pattern), F.lit(False))
