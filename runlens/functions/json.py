"""Strict JSON inspection on top of Spark's VARIANT type.

``try_parse_json`` turns text into a VARIANT (NULL when it does not parse) and
``schema_of_variant`` names the JSON type of any path, so type checks stay in
the JVM and need no Python UDF.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

from runlens.functions.time import iso_timestamp, utc_date


def parse(text: Column) -> Column:
    """VARIANT of the text, NULL when it is not valid JSON.

    The parser stops after the first value. Text behind it shows once the text
    stands inside an array and inside an object: only one whole value fits both.
    """
    wrap = lambda before, after: F.try_parse_json(F.concat(F.lit(before), text, F.lit(after)))
    return F.when(wrap('{"value":', "}").isNotNull(), F.try_variant_get(wrap("[", "]"), "$[0]", "variant"))


def kind(variant: Column) -> Column:
    """JSON type name of a VARIANT value.

    One of object, array, string, integer, number, boolean, null; SQL NULL
    when the value itself is missing (absent field or unparsable text).
    Integers outside 64 bits parse as decimals and therefore count as numbers.
    """
    return kind_of_schema(F.schema_of_variant(variant))


def kind_of_schema(schema: Column) -> Column:
    """JSON type name from a ``schema_of_variant`` string (see :func:`kind`)."""
    return (F.when(schema.isNull(), F.lit(None).cast("string"))
            .when(schema.startswith("OBJECT"), "object")
            .when(schema.startswith("ARRAY"), "array")
            .when(schema == "STRING", "string")
            .when(schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "integer")
            .when(schema == "BOOLEAN", "boolean")
            .when(schema == "VOID", "null")
            .otherwise("number"))


def field(variant: Column, name: str) -> Column:
    """The VARIANT at top-level key ``name`` (exact, case-sensitive)."""
    return F.try_variant_get(variant, _path(name), "variant")


def field_kind(variant: Column, name: str) -> Column:
    """JSON type of a top-level field; NULL when the field is absent."""
    return kind(field(variant, name))


def field_as(variant: Column, name: str, spark_type: str) -> Column:
    """A top-level field cast to a Spark type, NULL when absent or not castable."""
    return F.try_variant_get(variant, _path(name), spark_type)


def is_object(variant: Column) -> Column:
    return F.coalesce(kind(variant) == F.lit("object"), F.lit(False))


def type_ok(variant: Column, name: str, *allowed: str) -> Column:
    """True when the field is absent, JSON null, or one of the allowed kinds."""
    k = field_kind(variant, name)
    return k.isNull() | k.isin("null", *allowed)


def as_map(variant: Column) -> Column:
    """A JSON object as ``map<string, variant>``; NULL for anything else."""
    return F.when(is_object(variant), F.try_variant_get(variant, "$", "map<string,variant>"))


def sorted_json(map_col: Column) -> Column:
    """Compact JSON text of a ``map<string, variant>`` with keys sorted."""
    entries = F.array_sort(
        F.map_entries(map_col),
        lambda left, right: F.when(left["key"] < right["key"], -1)
        .when(left["key"] > right["key"], 1).otherwise(0))
    return F.to_json(F.map_from_entries(entries))


def overlay(defaults: Column, overrides: Column) -> Column:
    """Top-level merge of two ``map<string, variant>``: override keys replace whole."""
    base = F.coalesce(defaults, F.create_map().cast("map<string,variant>"))
    top = F.coalesce(overrides, F.create_map().cast("map<string,variant>"))
    kept = F.map_filter(base, lambda k, _v: ~F.array_contains(F.map_keys(top), k))
    return F.map_concat(kept, top)


def fits(value: Column, layout: DataType) -> Column:
    """True when a VARIANT is missing, JSON null, or of the type ``layout`` names, at any depth.

    Fields outside the layout don't matter. Integers must fit their width, and
    times and dates are ISO-8601 text.
    """
    k = kind(value)
    if isinstance(layout, StructType):
        typed = reduce(and_, [fits(field(value, f.name), f.dataType) for f in layout], k == "object")
    elif isinstance(layout, ArrayType):
        typed = (k == "array") & F.forall(_items(value), lambda x: fits(x, layout.elementType))
    elif isinstance(layout, MapType):
        typed = (k == "object") & F.forall(F.map_values(as_map(value)), lambda x: fits(x, layout.valueType))
    elif isinstance(layout, (TimestampType, DateType)):
        typed = (k == "string") & typed_value(value, layout).isNotNull()
    else:
        kinds = _SCALAR_KINDS.get(next((t for t in _SCALAR_KINDS if isinstance(layout, t)), None))
        if kinds is None:
            raise ValueError(f"a JSON value can't be read as {layout.simpleString()}")
        typed = k.isin(*kinds) & typed_value(value, layout).isNotNull()
    return k.isNull() | (k == "null") | F.coalesce(typed, F.lit(False))


_SCALAR_KINDS = {
    StringType: ["string"],
    BooleanType: ["boolean"],
    IntegralType: ["integer"],
    FractionalType: ["integer", "number"],
}


def typed_value(value: Column, layout: DataType) -> Column:
    """A VARIANT that fits ``layout`` as a column of that type; missing and JSON null values are NULL."""
    if isinstance(layout, StructType):
        fields = F.struct(*[typed_value(field(value, f.name), f.dataType).alias(f.name) for f in layout])
        return F.when(kind(value) == "object", fields)
    if isinstance(layout, ArrayType):
        return F.transform(_items(value), lambda x: typed_value(x, layout.elementType))
    if isinstance(layout, MapType):
        return F.transform_values(as_map(value), lambda _key, x: typed_value(x, layout.valueType))
    if isinstance(layout, (TimestampType, DateType)):
        instant = iso_timestamp(F.try_variant_get(value, "$", "string"))
        return instant if isinstance(layout, TimestampType) else utc_date(instant)
    return F.try_variant_get(value, "$", layout.simpleString())


def _items(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>")


def _path(name: str) -> str:
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"
