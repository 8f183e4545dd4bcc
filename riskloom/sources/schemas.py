"""Declared schemas of the raw feeds."""

from pyspark.sql import types as T

# The 15 columns of the card transaction feed, in order.
TRANSACTION_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("geo_location", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("is_fraud", T.IntegerType()),
])

# The 17 columns of the KYC identity feed, in order.
KYC_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone_hash", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("ssn_hash", T.StringType()),
    T.StructField("date_of_birth", T.DateType()),
    T.StructField("kyc_date", T.DateType()),
    T.StructField("risk_score", T.DoubleType()),
    T.StructField("employment_status", T.StringType()),
    T.StructField("annual_income", T.DoubleType()),
])

TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]
KYC_COLUMNS = [f.name for f in KYC_SCHEMA.fields]

# Fields a decoded transaction message must carry to be usable.
REQUIRED_MESSAGE_FIELDS = ["transaction_id", "account_id", "amount", "event_time"]
