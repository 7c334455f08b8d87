"""Strict JSON schema validation using Spark's variant type.

``from_json`` is too permissive for validation: it ignores trailing text and coerces numbers to strings.
A variant preserves the JSON type of every value, so each document is parsed once in the JVM and then
validated against a schema.
"""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    exists,
    forall,
    is_variant_null,
    lit,
    regexp_extract,
    schema_of_variant,
    substring_index,
    try_element_at,
    try_variant_get,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)


def json_type(text: Column) -> Column:
    """Return the JSON type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    type_names = {
        "{": "object",
        "[": "array",
        '"': "string",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    }
    type_by_first_char = create_map(
        *(lit(item) for entry in type_names.items() for item in entry)
    )
    return coalesce(
        try_element_at(type_by_first_char, regexp_extract(text, r"\S", 0)),
        lit("number"),
    )


def read_as(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``, dropping undeclared fields. Validate with ``conforms_to_type`` first."""
    return try_variant_get(value, "$", data_type.simpleString())


def conforms_to_type(value: Column, data_type: DataType, path: str = "$") -> Column:
    """Check whether the JSON value at ``path`` matches ``data_type`` without type coercion.

    Nullable struct fields may be missing or null. Array elements must not be null.
    """
    if isinstance(data_type, StructType):
        field_checks = (
            _field_conforms(
                value, field.dataType, f"{path}.{field.name}", field.nullable
            )
            for field in data_type
        )
        return reduce(and_, field_checks, is_object(value, path))
    if isinstance(data_type, ArrayType):
        elements = _get_at_path(value, path, "array<variant>")
        return forall(
            elements, lambda element: conforms_to_type(element, data_type.elementType)
        ).eqNullSafe(True)
    return _scalar_conforms(value, data_type, path).eqNullSafe(True)


def is_object(value: Column, path: str = "$") -> Column:
    """Check whether the JSON value at ``path`` is an object."""
    return _get_at_path(value, path, "struct<>").isNotNull()


def lacks_field(value: Column, schema: StructType) -> Column:
    """Check whether an object has a missing or null required field, recursing into arrays of structs."""
    missing_checks = [
        _is_absent(value, f"$.{field.name}") for field in schema if not field.nullable
    ]
    missing_checks += [
        _any_element_has_missing_field(
            _get_at_path(value, f"$.{field.name}", "array<variant>"),
            field.dataType.elementType,
        )
        for field in schema
        if isinstance(field.dataType, ArrayType)
        and isinstance(field.dataType.elementType, StructType)
    ]
    return is_object(value) & reduce(or_, missing_checks)


def _any_element_has_missing_field(elements: Column, schema: StructType) -> Column:
    return exists(elements, lambda element: lacks_field(element, schema)).eqNullSafe(
        True
    )


def _field_conforms(
    value: Column, data_type: DataType, path: str, nullable: bool
) -> Column:
    matches_type = conforms_to_type(value, data_type, path)
    return matches_type | _is_absent(value, path) if nullable else matches_type


def _scalar_conforms(value: Column, data_type: DataType, path: str) -> Column:
    # Numbers that have a decimal point or exponent, or exceed 64 bits, are parsed as DECIMAL or DOUBLE.
    actual_type = schema_of_variant(_get_at_path(value, path))
    match data_type:
        case StringType():
            return actual_type == "STRING"
        case LongType():
            return actual_type == "BIGINT"
        case IntegerType():
            return (actual_type == "BIGINT") & _get_at_path(
                value, path, "bigint"
            ).try_cast("int").isNotNull()
        case DoubleType():
            return substring_index(actual_type, "(", 1).isin(
                "BIGINT", "DECIMAL", "DOUBLE"
            )
    raise TypeError(f"JSON values cannot be checked against {data_type.simpleString()}")


def _is_absent(value: Column, path: str) -> Column:
    field_value = _get_at_path(value, path)
    return field_value.isNull() | is_variant_null(field_value)


def _get_at_path(value: Column, path: str, sql_type: str = "variant") -> Column:
    return try_variant_get(value, path, sql_type)
