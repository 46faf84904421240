"""Table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()

_WIDENS_FROM = {INT: (ShortType(),), LONG: (ShortType(), INT), DOUBLE: (FloatType(),)}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base``, if given, followed by ``columns``."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


# IDs have 18 digits: they fit in a long but must never be cast to double, which loses precision.
SUBSCRIBERS = schema(
    id=LONG,
    email=TEXT,
    status=TEXT,
    source=TEXT,
    sent=LONG,
    opens_count=LONG,
    clicks_count=LONG,
    open_rate=DOUBLE,
    click_rate=DOUBLE,
    ip_address=TEXT,
    subscribed_at=TIME,
    unsubscribed_at=TIME,
    created_at=TIME,
    updated_at=TIME,
    fields=TEXT,
    groups=TEXT,
    opted_in_at=TIME,
    optin_ip=TEXT,
)
ACTIVITY = schema(
    id=LONG,
    log_name=TEXT,
    subject_id=LONG,
    subject_type=TEXT,
    properties=TEXT,
    created_at=TIME,
    updated_at=TIME,
    subscriber_id=LONG,
)
DECODED_ACTIVITY = schema(ACTIVITY, campaign_id=TEXT)
SLIM_ACTIVITY = schema(
    id=LONG,
    log_name=TEXT,
    subject_id=LONG,
    subject_type=TEXT,
    campaign_id=TEXT,
    created_at=TIME,
    updated_at=TIME,
    subscriber_id=LONG,
)
SUBSCRIBER_PAGES = schema(
    request_id=LONG, export_id=LONG, page_cursor=TEXT, fetched_at=TIME, body=TEXT
)
ACTIVITY_PAGES = schema(
    request_id=LONG,
    subscriber_id=LONG,
    page=INT,
    fetched_at=TIME,
    http_status=INT,
    body=TEXT,
)
CSV_LINES = schema(file_id=LONG, line_no=LONG, line=TEXT)

CLEAN_SUBSCRIBERS = schema(
    id=LONG,
    email=TEXT,
    source=TEXT,
    sent=LONG,
    opens_count=LONG,
    clicks_count=LONG,
    open_rate=DOUBLE,
    click_rate=DOUBLE,
    subscribed_at=TIME,
    ctor=DOUBLE,
    tier=TEXT,
)
EVENTS = schema(subject_type=TEXT, event_time=TIME, subscriber_id=LONG, email_id=TEXT)
SESSIONS = schema(
    subscriber_id=LONG,
    email_id=TEXT,
    first_clk_time=TIME,
    first_opn_time=TIME,
    clks_b4_opn=INT,
    opn_to_first_clk_gap=DOUBLE,
    min_clk_time_gap=DOUBLE,
    click_counts=LONG,
)
COUNTERS = ["sent", "opens_count", "clicks_count"]
SESSION_KEY = ["subscriber_id", "email_id"]

EARLY_CLICK_SHARE = "clks_b4_opn_prop"
LATENCY = "opn_to_first_clk_gap_avg"
CLICK_GAP = "min_clk_sec_gap_avg"
CLICK_COUNT = "click_counts_avg"
FEATURE_NAMES = [EARLY_CLICK_SHARE, LATENCY, CLICK_GAP, CLICK_COUNT]
FEATURES = schema(subscriber_id=LONG, **dict.fromkeys(FEATURE_NAMES, DOUBLE))
SCORES = schema(
    FEATURES,
    ctor=DOUBLE,
    has_click_signal=BOOLEAN,
    bot_score=INT,
    bot_probability=DOUBLE,
)


def enforce_schema(df: DataFrame, expected: StructType, table_name: str) -> DataFrame:
    """Select the expected columns, upcasting narrower numeric types.

    Raises:
        SchemaError: If any columns are missing or have the wrong type. The message lists them all.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    columns, errors = [], []
    for field in expected:
        actual_type = actual_types.get(field.name)
        if actual_type == field.dataType:
            columns.append(field.name)
        elif actual_type in _WIDENS_FROM.get(field.dataType, ()):
            columns.append(col(field.name).cast(field.dataType))
        elif actual_type is None:
            errors.append(f"{field.name} is missing")
        else:
            expected_type = field.dataType.simpleString()
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df.select(*columns)
