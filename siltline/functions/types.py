"""Type widening and safe casts that match nested fields by name and return null instead of failing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

_INTEGER_TYPES = (ByteType(), ShortType(), IntegerType(), LongType())
_COMPLEX_TYPES = (StructType, ArrayType, MapType)
_MAX_DECIMAL_DIGITS = 38

DEFAULT_VALUE = "default_sql"
"""Column metadata key for the SQL default value of rows written before the column was added."""


def quoted(name: str) -> str:
    """Quote a SQL identifier so that dots and other special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_type(data_type: DataType) -> str:
    """Return the DDL string for a data type, with field names quoted."""
    if isinstance(data_type, StructType):
        return f"struct<{', '.join(f'{quoted(f.name)}: {sql_type(f.dataType)}' for f in data_type)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{sql_type(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return f"map<{sql_type(data_type.keyType)}, {sql_type(data_type.valueType)}>"
    return data_type.simpleString()


def _both_instances_of(type_class: type, left: DataType, right: DataType) -> bool:
    return isinstance(left, type_class) and isinstance(right, type_class)


def plain(data_type: DataType) -> DataType:
    """Recursively make a type nullable and strip field metadata, matching the schema read back from storage."""
    if isinstance(data_type, StructType):
        return StructType([StructField(f.name, plain(f.dataType)) for f in data_type])
    if isinstance(data_type, ArrayType):
        return ArrayType(plain(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(plain(data_type.keyType), plain(data_type.valueType))
    return data_type


def widen(old: DataType, new: DataType) -> DataType:
    """Return the narrowest common type, promoting from integer to double to string.

    Structs keep their existing field order, with new fields appended.
    """
    if old == new or isinstance(new, NullType):
        return old
    if isinstance(old, NullType):
        return new
    if _both_instances_of(StructType, old, new):
        field_types = {f.name: f.dataType for f in old}
        for f in new:
            field_types[f.name] = widen(field_types.get(f.name, NullType()), f.dataType)
        return StructType(
            [StructField(name, data_type) for name, data_type in field_types.items()]
        )
    if _both_instances_of(ArrayType, old, new):
        return ArrayType(widen(old.elementType, new.elementType))
    if _both_instances_of(MapType, old, new):
        return MapType(
            widen(old.keyType, new.keyType), widen(old.valueType, new.valueType)
        )
    if _both_instances_of(IntegralType, old, new):
        return max(old, new, key=_INTEGER_TYPES.index)
    if _both_instances_of(DecimalType, old, new):
        scale = max(old.scale, new.scale)
        precision = scale + max(old.precision - old.scale, new.precision - new.scale)
        return (
            DecimalType(precision, scale)
            if precision <= _MAX_DECIMAL_DIGITS
            else StringType()
        )
    return DoubleType() if _both_instances_of(NumericType, old, new) else StringType()


def is_additive_change(old: DataType, new: DataType) -> bool:
    """Check whether Parquet files written with the old type can be read with the new type without conversion."""
    if _both_instances_of(StructType, old, new):
        return all(
            f.name in new.names and is_additive_change(f.dataType, new[f.name].dataType)
            for f in old
        )
    if _both_instances_of(ArrayType, old, new):
        return is_additive_change(old.elementType, new.elementType)
    if _both_instances_of(MapType, old, new):
        return old.keyType == new.keyType and is_additive_change(
            old.valueType, new.valueType
        )
    return old == new


def conversion(expr: str, source: DataType, target: DataType) -> str:
    """Build SQL that casts `expr` to the target type. Missing fields and incompatible values become null.

    Conversions between complex types and strings use JSON. Whole-number doubles are converted to strings
    without a decimal part, since they may have been integers before the column was widened.
    """
    if plain(source) == plain(target):
        return expr
    if _both_instances_of(StructType, source, target):
        fields_sql = ", ".join(
            f"{sql_literal(f.name)}, {_field_conversion_sql(f'{expr}.', source, f)}"
            for f in target
        )
        return f"if({expr} IS NULL, NULL, named_struct({fields_sql}))"
    if _both_instances_of(ArrayType, source, target):
        return f"transform({expr}, element -> {conversion('element', source.elementType, target.elementType)})"
    if _both_instances_of(MapType, source, target):
        return f"transform_values({expr}, (name, entry) -> {conversion('entry', source.valueType, target.valueType)})"
    if isinstance(source, _COMPLEX_TYPES) and isinstance(target, StringType):
        return f"to_json({expr})"
    if isinstance(source, StringType) and isinstance(target, _COMPLEX_TYPES):
        return f"try_cast(try_parse_json({expr}) AS {sql_type(target)})"
    if isinstance(source, _COMPLEX_TYPES) or isinstance(target, _COMPLEX_TYPES):
        return f"CAST(NULL AS {sql_type(target)})"
    if isinstance(source, DoubleType) and isinstance(target, StringType):
        return f"if({expr} % 1 = 0 AND abs({expr}) <= {2**53}, string(bigint({expr})), string({expr}))"
    return f"try_cast({expr} AS {sql_type(target)})"


def _field_conversion_sql(
    prefix: str, source_schema: StructType, target_field: StructField
) -> str:
    if target_field.name not in source_schema.names:
        return f"CAST(NULL AS {sql_type(target_field.dataType)})"
    return conversion(
        prefix + quoted(target_field.name),
        source_schema[target_field.name].dataType,
        target_field.dataType,
    )


def conformed_columns(
    source_schema: StructType, target_schema: StructType
) -> list[Column]:
    """Build expressions that cast source columns to the target schema by name, using null for missing columns."""
    return [
        F.expr(_field_conversion_sql("", source_schema, f)).alias(f.name)
        for f in target_schema
    ]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform a DataFrame to `schema`: cast columns by name, add missing columns as nulls and drop extra columns."""
    return (
        df
        if plain(df.schema) == plain(schema)
        else df.select(*conformed_columns(df.schema, schema))
    )
