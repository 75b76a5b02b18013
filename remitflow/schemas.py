"""Fixed schemas of the inputs and outputs. Nothing is inferred."""

from pyspark.sql import types as T

# The twelve fields of a transfer, in message and table order.
TRANSACTION_FIELDS = [
    "id", "step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
    "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud",
]
INTEGER_FIELDS = ["id", "step", "isFraud", "isFlaggedFraud"]
DOUBLE_FIELDS = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]
STRING_FIELDS = ["type", "nameOrig", "nameDest"]

# Transaction table: step is stored as text, the other integers as BIGINT.
TRANSACTION_TABLE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("step", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("nameOrig", T.StringType()),
    T.StructField("oldbalanceOrg", T.DoubleType()),
    T.StructField("newbalanceOrig", T.DoubleType()),
    T.StructField("nameDest", T.StringType()),
    T.StructField("oldbalanceDest", T.DoubleType()),
    T.StructField("newbalanceDest", T.DoubleType()),
    T.StructField("isFraud", T.LongType()),
    T.StructField("isFlaggedFraud", T.LongType()),
])

# Broker deliveries as they are landed for the service.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("ordering_key", T.StringType()),
    T.StructField("attributes", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("content_type", T.StringType()),
    ])),
    T.StructField("payload", T.BinaryType()),
])

# Raw text lines of a dimension extract.
LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line", T.StringType()),
])

CUSTOMER_COLUMNS = ["customer_id", "customer_name"]
ACCOUNT_COLUMNS = ["account_number", "customer_id", "card_number", "expiration"]

# The eleven values that identify a transfer path, in graph statement order.
PATH_VALUE_COLUMNS = [
    "orig_customer_id", "orig_name", "orig_account", "orig_card", "orig_expiration",
    "amount", "dest_account", "dest_card", "dest_expiration", "dest_customer_id", "dest_name",
]
PATH_COLUMNS = ["path_id"] + PATH_VALUE_COLUMNS
PATH_SCHEMA = T.StructType(
    [T.StructField("path_id", T.StringType())]
    + [T.StructField(c, T.DoubleType() if c == "amount" else T.StringType())
       for c in PATH_VALUE_COLUMNS]
)

# Quarantine tables.
REJECTED_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("record_id", T.LongType()),
    T.StructField("raw", T.StringType()),
    T.StructField("reason", T.StringType()),
])
UNMATCHED_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("nameOrig", T.StringType()),
    T.StructField("nameDest", T.StringType()),
    T.StructField("reason", T.StringType()),
])
# The service also keeps what another attempt needs, and the first reason.
SET_ASIDE_SCHEMA = T.StructType(UNMATCHED_SCHEMA.fields + [
    T.StructField("amount", T.DoubleType()),
    T.StructField("first_reason", T.StringType()),
])
RECOVERED_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("first_reason", T.StringType()),
    T.StructField("path_id", T.StringType()),
])

# Transfers from messages that were rejected at first.
REDRIVEN_SCHEMA = T.StructType(
    [T.StructField("delivery_id", T.LongType()), T.StructField("first_reason", T.StringType())]
    + TRANSACTION_TABLE_SCHEMA.fields
)

# Accepted transfers with their delivery, as the service can land them for
# downstream streaming queries.
ACCEPTED_SCHEMA = T.StructType(
    [T.StructField("delivery_id", T.LongType()), T.StructField("publish_time", T.TimestampType())]
    + TRANSACTION_TABLE_SCHEMA.fields
)
