"""Strict RFC 8259 JSON parsing built on Spark's variant type.

The quality gates must distinguish a missing key from a null value and an array from a string that
looks like one, and a mistyped element must not null its whole array. ``from_json`` can do neither.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# Casting to this type succeeds for all objects and nothing else, without copying their fields.
_ANY_OBJECT = "struct<_: variant>"

# Variant source types accepted for each target Spark type.
_SOURCE_TYPES = {
    LongType(): ("BIGINT",),
    DoubleType(): ("BIGINT", "DECIMAL", "DOUBLE"),
    StringType(): ("STRING",),
}

_READER_OPTIONS = {
    "columnNameOfCorruptRecord": "_mistyped",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_NON_STRING_VALUE_PATTERN = (
    r"(?m)^(?:[\[{]|(?:true|false|-?\d[\d.eE+-]*|\"-?Infinity\")$)"
)


@dataclass(frozen=True)
class JsonValue:
    """The value at a path in parsed JSON. ``value["key"]`` selects a field by its exact name."""

    variant: Column
    path: str

    def __getitem__(self, key: str) -> "JsonValue":
        return JsonValue(self.variant, f"{self.path}.{key}")

    def cast(self, data_type: str) -> Column:
        """Apply Spark's lenient variant cast, returning null if the cast fails."""
        return F.try_variant_get(self.variant, self.path, data_type)

    def is_absent(self) -> Column:
        """Return true for a missing key or an invalid document, and false for a JSON null."""
        return self.cast("variant").isNull()

    def is_null(self) -> Column:
        return F.is_variant_null(self.cast("variant"))

    def is_object(self) -> Column:
        return self.cast(_ANY_OBJECT).isNotNull()

    def length(self) -> Column:
        """Return the number of elements, or null if the value is not an array."""
        return F.array_size(self.cast(f"array<{_ANY_OBJECT}>")).cast("bigint")

    def read(self, data_type: DataType) -> Column:
        """Read the value as ``data_type``, nulling only fields or elements of the wrong type."""
        return _cast_variant(
            self.cast(_with_variant_leaves(data_type).simpleString()), data_type
        )


def parse_json(df: DataFrame, text: Column) -> tuple[DataFrame, JsonValue]:
    """Parse ``text`` once per row; return ``df`` with a ``_json`` column, and the root value.

    The root is absent unless the text is exactly one JSON value. Duplicate keys keep the last
    value. Spark only supports that through a session config, which is enabled as a side effect.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark ignores content after the first value, so wrap the text in an array ending with its
    # own hash. Trailing content then either makes the array invalid or displaces the hash.
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )
    verified = F.filter(
        F.array(wrapped), lambda v: F.try_variant_get(v, "$[1]", "string") == sentinel
    )
    # Using a generator stops Spark from inlining the parse into every downstream filter.
    return df.withColumn("_json", F.explode_outer(verified)), JsonValue(
        F.col("_json"), "$[0]"
    )


def with_typed_json(df: DataFrame, text: Column, schema: StructType) -> DataFrame:
    """Add the ``schema`` fields of the leading object in ``text``, as ``JsonValue.read`` would.

    ``from_json`` is several times faster and gives the same result when every value matches its
    declared type. Only documents with a possible type mismatch are parsed a second time.
    """
    reader_schema = StructType([*schema, StructField("_mistyped", StringType())])
    fast_path_df = df.select(
        "*", F.inline(F.array(F.from_json(text, reader_schema, _READER_OPTIONS)))
    )
    # from_json silently stringifies mistyped values in string fields instead of reporting them.
    string_values = F.concat_ws("\n", *_string_field_paths(schema))
    text_to_reparse = F.coalesce(
        "_mistyped", F.when(string_values.rlike(_NON_STRING_VALUE_PATTERN), text)
    )
    parsed_df, document = parse_json(
        fast_path_df.withColumn("_doubtful", text_to_reparse), F.col("_doubtful")
    )
    fields = (
        F.when(F.isnull("_doubtful"), F.col(field.name))
        .otherwise(document[field.name].read(field.dataType))
        .alias(field.name)
        for field in schema
    )
    return parsed_df.select(*df.columns, *fields)


def json_type(variant: Column) -> Column:
    """Return a variant's JSON type name; ``integer`` is a literal with no fraction or exponent."""
    # Map variant type names to JSON type names.
    names = {
        "VOID": "null",
        "BOOLEAN": "boolean",
        "BIGINT": "integer",
        "DECIMAL": "number",
        "DOUBLE": "number",
        "STRING": "string",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    return F.map_from_arrays(F.lit(list(names)), F.lit(list(names.values())))[
        _type_name(variant)
    ]


def truncate_long_numbers(text: Column) -> Column:
    """Truncate digit sequences outside JSON strings to 18 digits. Use only for type inference.

    A variant stores integers wider than 64 bits the same way as fractional numbers, so
    ``json_type`` could not otherwise tell them apart.
    """
    string_or_digits = r'("(?:[^"\\]++|\\.)*+")|(\d{18})\d+'
    truncated = F.regexp_replace(text, string_or_digits, "$1$2")
    return F.when(text.rlike(r"\d{19}"), truncated).otherwise(text)


def _type_name(variant: Column) -> Column:
    return F.substring_index(
        F.substring_index(F.schema_of_variant(variant), "<", 1), "(", 1
    )


def _string_field_paths(data_type: DataType, *path: str) -> list[str]:
    if isinstance(data_type, StructType):
        return [
            p
            for field in data_type
            for p in _string_field_paths(field.dataType, *path, field.name)
        ]
    if isinstance(data_type, ArrayType):
        return _string_field_paths(data_type.elementType, *path)
    return [".".join(path)] if data_type == StringType() else []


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
    return VariantType()


def _cast_variant(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = [
            _cast_variant(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _cast_variant(element, data_type.elementType)
        )
    is_compatible = _type_name(value).isin(*_SOURCE_TYPES[data_type])
    return F.when(
        is_compatible, F.try_variant_get(value, "$", data_type.simpleString())
    )
