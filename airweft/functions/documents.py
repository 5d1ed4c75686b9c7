"""Expressions for parsing nested JSON leniently and sanitising values for valid JSON output."""

import secrets

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StructField,
    StructType,
    VariantType,
)

from airweft.functions.scalars import bind, finite_or_null, identifier, struct, text

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                      'columnNameOfCorruptRecord', '_misfit')"""
# Final key of the JSON envelope. It is random so that a body cannot forge the end of the envelope.
_SENTINEL_FIELD = f"closed_{secrets.token_hex(8)}"


def parse_json_body(body: str, schema: str) -> str:
    """Parse a body into a struct of the DDL ``schema``; null unless it is exactly one JSON object.

    A value of the wrong type becomes null without shifting or dropping adjacent values.
    ``from_json`` alone would lose the entire enclosing array, so the few bodies it rejects fall
    back to variant parsing with per-value casts. For duplicate keys, the last value is used.
    """
    struct_type = StructType.fromDDL(schema)
    parsed = f"from_json({_wrap_in_envelope(body)}, {_envelope_schema(struct_type)}, {_STRICT_JSON_OPTIONS})"
    fallback = bind(
        "document",
        _parse_variant(body, struct_type),
        f"nvl2(document, {_try_cast_variant('document', struct_type)}, NULL)",
    )
    unwrapped = (
        f"if(typed.{_SENTINEL_FIELD} AND size(typed.bodies) = 1, typed.bodies[0], NULL)"
    )
    return bind("typed", parsed, f"if(typed._misfit IS NULL, {unwrapped}, {fallback})")


def extract_json_string(body: str, field: str) -> str:
    """Extract ``field`` from a JSON body, or return null if it is missing or not a string."""
    document = _parse_variant(body, StructType().add(field, "string"))
    value = f"try_variant_get({document}, '$.{field}')"
    return bind(
        "found", value, "if(schema_of_variant(found) = 'STRING', string(found), NULL)"
    )


def nullify_non_finite(value: str, data_type: DataType, depth: int = 0) -> str:
    """Recursively replace NaN and infinite values, which JSON cannot represent, with null."""
    item = f"item_{depth}"
    if isinstance(data_type, (DoubleType, FloatType)):
        return finite_or_null(value)
    if isinstance(data_type, ArrayType):
        return f"transform({value}, {item} -> {nullify_non_finite(item, data_type.elementType, depth + 1)})"
    if isinstance(data_type, MapType):
        cleaned = nullify_non_finite(item, data_type.valueType, depth + 1)
        return f"transform_values({value}, (key_{depth}, {item}) -> {cleaned})"
    if isinstance(data_type, StructType):
        fields = {
            field.name: nullify_non_finite(
                f"{value}.{identifier(field.name)}", field.dataType, depth
            )
            for field in data_type
        }
        return f"if({value} IS NULL, NULL, {struct(**fields)})"
    return value


def _wrap_in_envelope(body: str) -> str:
    """Wrap a body in an outer object to detect trailing content, which Spark otherwise ignores."""
    return f"""concat('{{"bodies":[', {body}, '],"{_SENTINEL_FIELD}":true}}')"""


def _envelope_schema(data_type: DataType) -> str:
    return text(
        f"bodies ARRAY<{data_type.simpleString()}>, {_SENTINEL_FIELD} BOOLEAN, _misfit STRING"
    )


def _parse_variant(body: str, schema: StructType) -> str:
    """Parse a body into a variant; null unless it is exactly one JSON object.

    Variants reject duplicate keys, so such bodies are parsed using ``schema`` with variant leaves.
    """
    envelope = _wrap_in_envelope(body)
    fallback = f"from_json({envelope}, {_envelope_schema(_with_variant_leaves(schema))}, {_STRICT_JSON_OPTIONS})"
    parsed = f"coalesce(try_parse_json({envelope}), to_variant_object({fallback}))"
    is_valid = f"json_object_keys({envelope}) = array('bodies', '{_SENTINEL_FIELD}')"
    bodies = (
        f"if({is_valid}, try_variant_get({parsed}, '$.bodies', 'ARRAY<VARIANT>'), NULL)"
    )
    is_object = "size(bodies) = 1 AND startswith(to_json(get(bodies, 0)), '{')"
    return bind("bodies", bodies, f"if({is_object}, bodies[0], NULL)")


def _with_variant_leaves(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_variant_leaves(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_variant_leaves(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(data_type.keyType, _with_variant_leaves(data_type.valueType))
    return VariantType()


def _try_cast_variant(variant: str, data_type: DataType, depth: int = 0) -> str:
    """Recursively cast a variant to ``data_type``, using null for values that cannot be cast."""
    item = f"item_{depth}"
    if isinstance(data_type, StructType):
        fields = {
            field.name: _try_cast_variant(
                f"try_variant_get({variant}, '$.{field.name}')", field.dataType, depth
            )
            for field in data_type
        }
        return struct(**fields)
    if isinstance(data_type, ArrayType):
        element = _try_cast_variant(item, data_type.elementType, depth + 1)
        return f"transform(try_cast({variant} AS ARRAY<VARIANT>), {item} -> {element})"
    if isinstance(data_type, MapType):
        entries = f"try_cast({variant} AS MAP<STRING, VARIANT>)"
        value = _try_cast_variant(item, data_type.valueType, depth + 1)
        return f"transform_values({entries}, (key_{depth}, {item}) -> {value})"
    if isinstance(data_type, NumericType):
        # Cast via JSON text so that booleans and quoted strings are not coerced to numbers.
        return f"try_cast(to_json({variant}) AS {data_type.simpleString()})"
    return f"try_cast({variant} AS {data_type.simpleString()})"
