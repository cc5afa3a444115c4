"""Explicit schemas for the stored tables. No job relies on schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tickloom.defaults import FEATURES

BINARY = BinaryType()
BOOLEAN = BooleanType()
STRING = StringType()
BYTE = ByteType()
INT = IntegerType()
LONG = LongType()
FLOAT, DOUBLE = FloatType(), DoubleType()
DATE, TIME = DateType(), TimestampNTZType()
DOUBLE_ARRAY = ArrayType(DOUBLE)


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns` as nullable fields."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The columns of an archive's headerless CSV, in file order.
TICK_CSV_SCHEMA = schema(
    agg_trade_id=LONG,
    price=DOUBLE,
    quantity=DOUBLE,
    first_trade_id=LONG,
    last_trade_id=LONG,
    timestamp=LONG,
    is_buyer_maker=BOOLEAN,
    is_best_match=BOOLEAN,
)
ARCHIVE_DAY_SCHEMA = schema(symbol=STRING, archive_date=DATE)
TICKS_SCHEMA = schema(ARCHIVE_DAY_SCHEMA, TICK_CSV_SCHEMA)

ARCHIVES_SCHEMA = schema(file_name=STRING, published_at=TIME, content=BINARY)
STORED_FILES_SCHEMA = schema(path=STRING, content=BINARY)
DOWNLOAD_REQUESTS_SCHEMA = schema(
    request_id=LONG, symbol=STRING, start_date=DATE, end_date=DATE
)
MARKETS_SCHEMA = schema(
    symbol=STRING,
    base_asset=STRING,
    quote_asset=STRING,
    tick_size=DOUBLE,
    base_url=STRING,
)
FAILURE_LOG_SCHEMA = schema(line_id=LONG, line=STRING)
FAILURE_LEDGER_SCHEMA = schema(logged_at=TIME, file_name=STRING, reason=STRING)
BAD_LINES_SCHEMA = schema(
    ARCHIVE_DAY_SCHEMA, file_name=STRING, line_no=LONG, reason=STRING, line=STRING
)

BAR_KEY_SCHEMA = schema(symbol=STRING, datetime=TIME)
BARS_SCHEMA = schema(
    BAR_KEY_SCHEMA,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume=DOUBLE,
    delta_volume=DOUBLE,
    count=LONG,
)
REPAIRED_BARS_SCHEMA = schema(BARS_SCHEMA, was_missing=BOOLEAN)
# Mergeable bars store the sort keys of their first and last trades so that more trades can be merged in later.
TRADE_ORDER_SCHEMA = schema(time_ms=LONG, agg_trade_id=LONG)
MERGEABLE_BARS_SCHEMA = schema(
    BARS_SCHEMA, first_trade=TRADE_ORDER_SCHEMA, last_trade=TRADE_ORDER_SCHEMA
)

TRAINING_TABLE_SCHEMA = schema(
    BAR_KEY_SCHEMA, **dict.fromkeys(FEATURES, DOUBLE), target=BYTE
)
FLOAT32_TRAINING_TABLE_SCHEMA = schema(
    BAR_KEY_SCHEMA, **dict.fromkeys(FEATURES, FLOAT), target=BYTE
)

MODEL_WEIGHTS_SCHEMA = schema(
    epoch=INT, tensor_name=STRING, shape=ArrayType(INT), weights=ArrayType(FLOAT)
)
LINEAR_MODEL_SCHEMA = schema(label=BYTE, intercept=DOUBLE, coefficients=DOUBLE_ARRAY)
SCORES_SCHEMA = schema(
    schema(model_name=STRING), BAR_KEY_SCHEMA, logits=ArrayType(FLOAT), target=BYTE
)
SIGNALS_SCHEMA = schema(
    BAR_KEY_SCHEMA,
    close=DOUBLE,
    logit_wait=DOUBLE,
    logit_buy=DOUBLE,
    logit_sell=DOUBLE,
    prediction=BYTE,
)
