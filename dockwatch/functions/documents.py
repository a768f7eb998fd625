"""Parse untrusted JSON against a declared schema, nulling only the invalid values.

``from_json`` is fast but lenient: it coerces ``true`` or ``1.5`` to a string, can skip a malformed
string, and nulls an entire array for one unexpected scalar. Each case can be detected from the
result or the raw text. The few affected documents are reparsed as variants, which preserve
every value's JSON type but take more than twice as long to parse.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

VARIANT_TYPE = VariantType()

# String fields that also accept fractional numbers, because providers send epochs quoted or unquoted.
# An unquoted number keeps its value but not its formatting, so 1705437000.0 parses as 1705437000.
_EPOCH_FIELDS = {"last_reported"}

# Wrapper and end-marker keys. They are randomly generated per process, so input cannot spoof them.
_WRAPPER, _END_MARK = (f"_{secrets.token_hex(8)}" for _ in range(2))

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_failed",
}

# Matches a boolean, array, object or overflowing number that from_json has coerced to a string.
_NON_STRING_PATTERN = r'true$|false$|\[|\{|"-?Infinity'

# Matches text that cannot contain a malformed string: only valid escapes and no embedded control characters.
_VALID_ESCAPES_PATTERN = (
    r'\A(?:[ -\[\]-\x{10ffff}]*+(?:\\["\\/bfnrt]|\\u\p{XDigit}{4}|\s*+\z))++\z'
)


def build_nested_struct(fields: Iterable[tuple[str, DataType]]) -> StructType:
    """Build a nested struct type from dotted field paths. Duplicate paths must have the same type."""
    leaf_types: dict[str, DataType] = {}
    nested_fields: dict[str, list[tuple[str, DataType]]] = {}
    for path, data_type in fields:
        name, _, subpath = path.partition(".")
        if subpath:
            nested_fields.setdefault(name, []).append((subpath, data_type))
        elif leaf_types.setdefault(name, data_type) != data_type:
            raise ValueError(f"The field {name} is declared with two types")
    field_types = leaf_types | {
        name: build_nested_struct(children) for name, children in nested_fields.items()
    }
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def quote_field_path(path: str) -> str:
    """Quote a dotted field path as a SQL identifier."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in path.split("."))


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns through a generator, so predicate pushdown doesn't duplicate their expressions."""
    columns_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(columns_struct)))


def with_parsed_document(df: DataFrame, text: Column, schema: StructType) -> DataFrame:
    """Parse ``text`` into a ``document`` column, which is null unless the text is exactly one JSON object.

    Missing or wrongly typed values become null, except that an integer in a string field is cast to
    a string. Array elements that aren't objects become null and keep their position.
    """
    # Both parsers ignore trailing content after the first value. To detect it, wrap the text in an
    # array and accept it only if the sole other element is the end marker.
    array_type = ArrayType(StructType([*schema, StructField(_END_MARK, IntegerType())]))
    json_array_sql = f"""concat('[', _text, ',{{"{_END_MARK}":1}}]')"""
    fast_result_sql = f"_quick.{_WRAPPER}"
    wrapper_schema = StructType().add(_WRAPPER, array_type).add("_failed", StringType())
    fast_parse = F.from_json(
        F.expr(f"""concat('{{"{_WRAPPER}":', {json_array_sql}, '}}')"""),
        wrapper_schema,
        _PARSER_OPTIONS,
    )
    is_malformed = f"_quick._failed IS NOT NULL AND ({fast_result_sql} IS NULL OR _text NOT RLIKE r'{_VALID_ESCAPES_PATTERN}')"
    needs_reparse = f"({is_malformed}) OR {_needs_reparse_sql(f'get({fast_result_sql}, 0)', schema)}"
    strict_result_sql = _strict_cast_sql(
        f"try_parse_json({json_array_sql})", array_type
    )
    parsed_df = (
        df.withColumn("_text", text)
        .withColumn("_quick", fast_parse)
        .withColumn(
            "_values",
            F.expr(f"if({needs_reparse}, {strict_result_sql}, {fast_result_sql})"),
        )
    )
    document = F.expr(
        f"if(size(_values) = 2 AND get(_values, 1).{_END_MARK} = 1, _values[0], NULL)"
    ).dropFields(_END_MARK)
    return with_columns_evaluated_once(parsed_df, {"document": document}).drop(
        "_text", "_quick", "_values"
    )


def _needs_reparse_sql(
    value_sql: str, data_type: DataType, field_name: str = ""
) -> str:
    """Build a SQL predicate that is true if ``from_json`` may have parsed a value incorrectly."""
    if isinstance(data_type, StructType):
        predicates = (
            _needs_reparse_sql(
                f"{value_sql}.{quote_field_path(field.name)}",
                field.dataType,
                field.name,
            )
            for field in data_type
        )
        return (
            " OR ".join(predicate for predicate in predicates if predicate != "false")
            or "false"
        )
    if isinstance(data_type, ArrayType):
        return f"{value_sql} IS NULL OR exists({value_sql}, item -> {_needs_reparse_sql('item', data_type.elementType)})"
    if isinstance(data_type, StringType):
        number_pattern = (
            r"-?[\d.]+E" if field_name in _EPOCH_FIELDS else r"-?\d+\.\d+(E|$)"
        )
        return f"{value_sql} RLIKE r'^({_NON_STRING_PATTERN}|{number_pattern})'"
    return "false"


def _strict_cast_sql(
    variant_sql: str, data_type: DataType, field_name: str = ""
) -> str:
    """Build SQL that casts a variant to the declared type, following the rules of :func:`with_parsed_document`."""
    if isinstance(data_type, VariantType):
        return variant_sql
    if isinstance(data_type, ArrayType):
        return f"transform(try_cast({variant_sql} AS ARRAY<VARIANT>), item -> {_strict_cast_sql('item', data_type.elementType)})"
    if isinstance(data_type, StructType):
        fields_ddl = ", ".join(
            f"{quote_field_path(name)}: VARIANT" for name in data_type.names
        )
        field_casts = ", ".join(
            f"{_strict_cast_sql(f'raw.{quote_field_path(field.name)}', field.dataType, field.name)} AS {quote_field_path(field.name)}"
            for field in data_type
        )
        # Transforming a single-element array binds the cast to a lambda variable, so it is evaluated once.
        struct_array_sql = f"array(try_cast({variant_sql} AS STRUCT<{fields_ddl}>))"
        return f"transform({struct_array_sql}, raw -> if(raw IS NULL, NULL, struct({field_casts})))[0]"
    if isinstance(data_type, StringType):
        # An integer that overflows 64 bits is typed as a decimal with a precision of 19 or more.
        type_pattern = "STRING|BIGINT|DECIMAL" + (
            "" if field_name in _EPOCH_FIELDS else r"\((19|[23]\d),0"
        )
    else:
        type_pattern = (
            "BIGINT" if isinstance(data_type, IntegralType) else "BIGINT|DECIMAL|DOUBLE"
        )
    return f"if(schema_of_variant({variant_sql}) RLIKE r'^({type_pattern})', try_cast({variant_sql} AS {data_type.typeName()}), NULL)"


def json_type(variant: Column | str) -> Column:
    """Return a variant's JSON type: ``string``, ``number``, ``boolean``, ``object``, ``array`` or ``null``."""
    variant_schema = F.schema_of_variant(variant)
    return (
        F.when(variant_schema == "STRING", "string")
        .when(
            variant_schema.isin("BIGINT", "DOUBLE")
            | variant_schema.startswith("DECIMAL"),
            "number",
        )
        .when(variant_schema == "BOOLEAN", "boolean")
        .when(variant_schema == "VOID", "null")
        .when(variant_schema.startswith("OBJECT"), "object")
        .when(variant_schema.startswith("ARRAY"), "array")
    )
