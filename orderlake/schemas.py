"""Schema definitions for the topic and data layers. All timestamps are timezone-naive UTC."""

from pyspark.sql.types import (
    BinaryType,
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

MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(38, 2)


def make_schema(base: StructType | None = None, /, **fields: DataType) -> StructType:
    """Build a nullable schema from ``base``, with ``fields`` overriding types or appending columns."""
    types = {field.name: field.dataType for field in base or ()} | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


MESSAGE = make_schema(
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    topic=StringType(),
    msg_partition=IntegerType(),
    msg_offset=LongType(),
    msg_ts=TimestampNTZType(),
)

# Payload schema of an order message.
ORDER = make_schema(
    order_id=StringType(),
    customer_id=StringType(),
    product_id=StringType(),
    quantity=IntegerType(),
    unit_price=DoubleType(),
    total_amount=DoubleType(),
    order_ts=StringType(),
)

BRONZE = make_schema(ORDER, order_date=DateType())

SILVER = make_schema(BRONZE, order_ts=TimestampNTZType())

CHECKOUT = make_schema(
    order_id=StringType(),
    customer_no=LongType(),
    product_id=StringType(),
    quantity=IntegerType(),
    placed_at=TimestampNTZType(),
)

CATALOGUE = make_schema(
    product_id=StringType(),
    product_name=StringType(),
    category=StringType(),
    price=MONEY,
)

DIM_CUSTOMER = make_schema(customer_key=LongType(), customer_id=StringType())

DIM_PRODUCT = make_schema(
    product_key=LongType(), product_id=StringType(), unit_price=MONEY
)

DIM_DATE = make_schema(
    date_key=LongType(),
    date=DateType(),
    day=IntegerType(),
    month=IntegerType(),
    quarter=IntegerType(),
    year=IntegerType(),
    is_weekend=BooleanType(),
)

FACT_SALES = make_schema(
    order_id=StringType(),
    date_key=LongType(),
    customer_key=LongType(),
    product_key=LongType(),
    quantity=IntegerType(),
    unit_price=MONEY,
    total_amount=MONEY,
    order_ts=TimestampNTZType(),
)
