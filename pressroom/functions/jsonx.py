"""Typed access to JSON text columns through Spark's VARIANT type.

``try_parse_json`` parses once into a binary variant; typed getters then check the JSON type of a
member before returning it, so a number never masquerades as a string and JSON null stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_object(text) -> Column:
    """VARIANT of a JSON object, or NULL when the text is NULL, invalid or not an object."""
    t = _c(text)
    v = F.try_parse_json(t)
    return F.when(t.rlike(r"^\s*\{") & v.isNotNull(), v)


def json_type(v, path: str) -> Column:
    """JSON type name of the member at ``path`` ('STRING', 'BOOLEAN', 'BIGINT', 'VOID', ...)."""
    return F.schema_of_variant(F.variant_get(_c(v), path, "variant"))


def get_string(v, path: str) -> Column:
    return F.when(json_type(v, path) == "STRING", F.try_variant_get(_c(v), path, "string"))


def get_boolean(v, path: str) -> Column:
    return F.when(json_type(v, path) == "BOOLEAN", F.try_variant_get(_c(v), path, "boolean"))


def is_integer_type(type_name: Column) -> Column:
    return type_name.isin("BIGINT", "INT", "SMALLINT", "TINYINT")


def get_integer(v, path: str) -> Column:
    return F.when(is_integer_type(json_type(v, path)), F.try_variant_get(_c(v), path, "bigint"))


def get_array(v, path: str) -> Column:
    """Array of VARIANT elements at ``path``; NULL when absent or not an array."""
    return F.when(json_type(v, path).startswith("ARRAY"), F.try_variant_get(_c(v), path, "array<variant>"))


def element_type(e) -> Column:
    return F.schema_of_variant(_c(e))
