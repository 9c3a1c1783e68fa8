"""Column type aliases and a helper for declaring schemas."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INTEGER = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
RATE = DecimalType(5, 2)
PRICE = DecimalType(10, 2)
AMOUNT = DecimalType(12, 2)
MONEY = DecimalType(38, 2)


def columns(*base_schemas: StructType, **dtypes: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by the columns in ``dtypes``."""
    fields = [field for schema in base_schemas for field in schema]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in dtypes.items()]
    )
