"""Declared schemas of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, TS, D, I, L, B = StringType(), TimestampType(), DoubleType(), IntegerType(), LongType(), BooleanType()

TRIALS = _schema(
    ("event_id", S), ("user_id", S), ("trial_started_at", TS), ("ingested_at", TS),
)

PAYMENTS = _schema(
    ("payment_id", S), ("user_id", S), ("payment_at", TS), ("amount", D), ("payment_type", S),
    ("payment_source", S), ("payment_status", S), ("billing_frequency", S), ("plan_code", S),
    ("ingested_at", TS),
)

DIM_USERS = _schema(
    ("user_id", S), ("conversion_gclid", S), ("conversion_msclkid", S), ("email", S),
    ("first_name", S), ("last_name", S), ("city", S), ("state", S), ("country", S), ("zip_code", S),
)

DIM_ATTRIBUTION = _schema(
    ("user_id", S), ("first_touch_gclid", S), ("first_touch_msclkid", S),
)

# The delivery ledger: one row per event, platform and delivery attempt.
LEDGER = _schema(
    ("event_id", S), ("event_type", S), ("platform", S), ("click_id", S), ("conversion_time", TS),
    ("conversion_value", D), ("conversion_action", S), ("currency_code", S), ("status", S),
    ("api_response", S), ("error_message", S), ("original_event_id", S), ("user_id", S),
    ("sent_at", TS), ("created_at", TS),
)
LEDGER_COLUMNS = [f.name for f in LEDGER.fields]
LEDGER_REQUIRED = ("event_id", "event_type", "platform", "conversion_time", "status")

ACTION_NAMES = _schema(("platform", S), ("event_type", S), ("action_name", S))

ACTION_CATALOG = _schema(("name", S), ("resource_name", S))

OUTBOX = _schema(
    ("platform", S), ("kind", S), ("batch_id", S), ("batch_index", I), ("event_id", S),
    ("event_type", S), ("user_id", S), ("click_id", S), ("conversion_time", TS),
    ("conversion_value", D), ("conversion_action", S), ("original_event_id", S),
    ("prepared_at", TS),
)
OUTBOX_COLUMNS = [f.name for f in OUTBOX.fields]

RESPONSES = _schema(
    ("platform", S), ("kind", S), ("batch_id", S), ("http_status", I), ("body", S),
    ("error_kind", S), ("error_text", S), ("received_at", TS),
)
RESPONSE_COLUMNS = [f.name for f in RESPONSES.fields]

# Result shapes.
CONVERSION_EVENT_COLUMNS = [
    "event_id", "event_type", "user_id", "conversion_time", "conversion_value", "gclid", "msclkid",
    "email", "first_name", "last_name", "city", "state", "country", "zip_code",
]
PERSONAL_COLUMNS = ["email", "first_name", "last_name", "city", "state", "country", "zip_code"]

REFUND_MATCH_COLUMNS = [
    "event_id", "event_type", "user_id", "conversion_time", "conversion_value", "original_event_id",
    "platform", "click_id", "original_conversion_time", "original_conversion_action",
]

OUTCOME_COLUMNS = ["platform", "kind", "batch_id", "batch_index", "event_id", "success", "message"]

ADDRESS_INFO = StructType([
    StructField("hashed_first_name", S), StructField("hashed_last_name", S), StructField("city", S),
    StructField("state", S), StructField("country_code", S), StructField("postal_code", S),
])
USER_IDENTIFIER = StructType([
    StructField("user_identifier_source", S), StructField("hashed_email", S),
    StructField("address_info", ADDRESS_INFO),
])
USER_IDENTIFIERS = ArrayType(USER_IDENTIFIER)

# JSON shapes of platform answers.
GOOGLE_RESPONSE = StructType([
    StructField("partial_failure_error", StructType([
        StructField("details", ArrayType(StructType([
            StructField("errors", ArrayType(StructType([
                StructField("message", S),
                StructField("location", StructType([
                    StructField("field_path_elements", ArrayType(StructType([
                        StructField("field_name", S), StructField("index", L),
                    ]))),
                ])),
            ]))),
        ]))),
    ])),
])

MICROSOFT_DETAIL = StructType([
    StructField("index", L), StructField("propertyName", S), StructField("errorMessage", S),
])

STATE = _schema(
    ("event_id", S), ("platform", S), ("last_status", S), ("attempts", L), ("failures", L),
    ("sent_rows", L), ("first_sent_at", TS), ("last_sent_at", TS),
)

DATE = DateType()
