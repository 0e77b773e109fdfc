"""Read and update JSON documents stored in variant columns."""

from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from martwright.functions.dates import UTC_TIMESTAMP_PATTERN
from martwright.functions.planning import let

_OBJECT_MAP_TYPE = "map<string,variant>"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate JSON key. Spark only supports this session-wide."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(text: Column) -> Column:
    """Parse ``text`` as a variant, returning null unless it is exactly one well-formed JSON value.

    Objects with duplicate keys require ``allow_duplicate_json_keys``.
    """
    # Spark ignores trailing content after the first value. Wrapping the text in an object makes
    # that a syntax error, and the checksum verifies that the wrapper was not closed early.
    checksum = F.crc32(text.cast("binary"))
    wrapped = F.from_json(
        F.concat(F.lit('{"value":'), text, F.lit(',"checksum":'), checksum, F.lit("}")),
        "value variant, checksum bigint, malformed string",
        {
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
            "columnNameOfCorruptRecord": "malformed",
        },
    )

    def unwrap(wrapper: Column) -> Column:
        return F.when(
            wrapper["malformed"].isNull() & (wrapper["checksum"] == checksum),
            wrapper["value"],
        )

    return let(wrapped, unwrap)


def get_path(document: Column, path: str) -> Column:
    """Return the variant at a dotted path, or null if the path does not exist."""
    return F.try_variant_get(document, f"$.{path}", "variant")


def members(value: Column) -> Column:
    """Return the fields of a JSON object as a map, or null for any other value."""
    return value.try_cast(_OBJECT_MAP_TYPE)


def json_type(value: Column) -> Column:
    """Return the type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    variant_type = F.schema_of_variant(value)
    return (
        F.when(members(value).isNotNull(), "object")
        .when(value.try_cast("array<variant>").isNotNull(), "array")
        .when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "null")
        .when(value.isNotNull(), "number")
    )


def _strict_cast_sql(column_name: str, path: str, data_type: DataType) -> str:
    """Build the SQL for ``extract_strict``. SQL text needs one Spark call even for wide schemas."""

    def extract_sql(as_type: str) -> str:
        return f"try_variant_get(`{column_name}`, '{path}', '{as_type}')"

    variant_type = f"schema_of_variant({extract_sql('variant')})"
    is_number = f"{variant_type} NOT IN ('STRING', 'BOOLEAN')"
    match data_type:
        case StructType():
            fields = ", ".join(
                f"'{field.name}', {_strict_cast_sql(column_name, f'{path}.{field.name}', field.dataType)}"
                for field in data_type
            )
            return (
                f"if({extract_sql('struct<>')} IS NULL, NULL, named_struct({fields}))"
            )
        case ArrayType():
            item_name = f"{column_name}_item"
            item_sql = _strict_cast_sql(item_name, "$", data_type.elementType)
            return f"transform({extract_sql('array<variant>')}, `{item_name}` -> {item_sql})"
        case StringType() | BooleanType():
            type_check = f"{variant_type} = '{data_type.simpleString().upper()}'"
        case TimestampType():
            type_check = f"{extract_sql('string')} RLIKE r'{UTC_TIMESTAMP_PATTERN}'"
        case IntegralType():
            type_check = f"{is_number} AND {extract_sql('double')} % 1 = 0"
        case NumericType():
            type_check = is_number
        case _:
            raise TypeError(f"JSON has no values of type {data_type.simpleString()}")
    return f"if({type_check}, {extract_sql(data_type.simpleString())}, NULL)"


def extract_strict(column_name: str, path: str, data_type: DataType) -> Column:
    """Extract the value at a dotted path of a variant column as ``data_type``, without coercion.

    Missing values and JSON type mismatches become null at any depth. Spark's built-in casts would
    coerce ``"7"`` to 7, and 7 to ``"7"``.
    """
    return F.expr(_strict_cast_sql(column_name, f"$.{path}", data_type))


def type_at(schema: StructType, path: str) -> DataType:
    """Return the data type of the schema field at a dotted path."""
    head, _, rest = path.partition(".")
    return type_at(schema[head].dataType, rest) if rest else schema[head].dataType


def _group_paths_by_root(paths: Iterable[str]) -> dict[str, list[str]]:
    grouped: dict[str, list[str]] = {}
    for path in paths:
        head, _, rest = path.partition(".")
        grouped.setdefault(head, []).append(rest)
    return grouped


def prune_schema(schema: StructType, paths: Iterable[str]) -> StructType:
    """Prune a nested schema to the given dotted paths."""
    return StructType(
        [
            (
                schema[head]
                if "" in subpaths
                else StructField(head, prune_schema(schema[head].dataType, subpaths))
            )
            for head, subpaths in _group_paths_by_root(paths).items()
        ]
    )


def nested_projection(
    paths: Iterable[str], parent: Column | None = None
) -> list[Column]:
    """Select dotted paths from struct columns, preserving nesting. Null structs stay null."""
    columns = []
    for head, subpaths in _group_paths_by_root(paths).items():
        value = F.col(head) if parent is None else parent[head]
        if "" not in subpaths:
            value = F.when(
                value.isNotNull(), F.struct(*nested_projection(subpaths, value))
            )
        columns.append(value.alias(head))
    return columns


def _fields_except(value: Column, name: str) -> Column:
    return F.map_filter(members(value), lambda key, _: key != name)


def with_value(document: Column, path: str, value: Column) -> Column:
    """Return the document with the variant ``value`` at a dotted path, creating missing parents.

    A non-object parent is replaced by an object, with any non-null value kept in ``former_value``.
    """
    head, _, rest = path.partition(".")
    if rest:
        value = with_value(get_path(document, head), rest, value)
    former_value_map = F.map_filter(
        F.create_map(F.lit("former_value"), document),
        lambda _, old_value: old_value.isNotNull() & ~F.is_variant_null(old_value),
    )
    other_fields = F.coalesce(_fields_except(document, head), former_value_map)
    return F.to_variant_object(
        F.map_concat(other_fields, F.create_map(F.lit(head), value))
    )


def without_value(document: Column, path: str) -> Column:
    """Return the document without the field at a dotted path. Its parent must be an object."""
    parent, _, name = path.rpartition(".")
    if parent:
        return with_value(
            document, parent, without_value(get_path(document, parent), name)
        )
    return F.to_variant_object(_fields_except(document, name))
