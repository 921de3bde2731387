"""Parse JSON Lines with stricter validation than Spark's JSON reader."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from paperlake.functions.text import WHITE_SPACE

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault'
)"""


def parse_object(column: str, schema: StructType) -> Column:
    """Parse a column for ``extract_typed_fields``. Return null unless it is a single JSON object matching ``schema``.

    ``from_json`` ignores anything after the first value, which would silently drop the second of two
    concatenated records. To detect this, the line is wrapped in an envelope that ends with its checksum,
    which the parser only reaches if there is no trailing content. ``from_json`` also coerces any value to
    a string, so string fields are first read as variants and their JSON types are validated.
    """
    checksum = f"xxhash64({column})"
    envelope = f"""concat('{{"body":', btrim({column}, '{WHITE_SPACE}'), ',"seal":', string({checksum}), '}}')"""
    envelope_schema = (
        f"body {_string_type_to_variant(schema)}, seal BIGINT, fault STRING"
    )
    is_valid = f"it.fault IS NULL AND it.seal = {checksum} AND {_check_string_types('it.body', schema)}"
    parsed = f"from_json({envelope}, '{envelope_schema}', {_STRICT_JSON_OPTIONS})"
    return F.expr(f"transform(array({parsed}), it -> if({is_valid}, it.body, NULL))[0]")


def extract_typed_fields(column: str, schema: StructType) -> list[Column]:
    """Cast each field of a parsed object separately, so Spark can prune the ones a query does not use."""
    return [
        F.expr(
            f"CAST({column}.`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
        )
        for field in schema
    ]


def _string_type_to_variant(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        fields = ", ".join(
            f"`{field.name}`: {_string_type_to_variant(field.dataType)}"
            for field in data_type
        )
        return f"STRUCT<{fields}>"
    if isinstance(data_type, ArrayType):
        return f"ARRAY<{_string_type_to_variant(data_type.elementType)}>"
    return "VARIANT" if isinstance(data_type, StringType) else data_type.simpleString()


def _check_string_types(expr: str, data_type: DataType) -> str:
    """Build a SQL predicate checking that every string in ``data_type``, at any depth, is a JSON string or null."""
    if isinstance(data_type, StructType):
        return " AND ".join(
            _check_string_types(f"{expr}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return f"({expr} IS NULL OR forall({expr}, item -> {_check_string_types('item', data_type.elementType)}))"
    if isinstance(data_type, StringType):
        return f"({expr} IS NULL OR schema_of_variant({expr}) IN ('STRING', 'VOID'))"
    return "true"
