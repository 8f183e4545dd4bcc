"""Readers for the raw tables, stored layers and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.sources.schemas import KYC_SCHEMA, TRANSACTION_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def use_utc(spark: SparkSession) -> None:
    """Every date, hour and week rule of the jobs is defined in UTC, so jobs set the session
    time zone to UTC before they read."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """One Parquet table of a data folder, optionally under a declared schema (session in UTC)."""
    use_utc(spark)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw card transactions under the fixed 15-column schema."""
    return read_table(spark, data_dir, "card_transactions", TRANSACTION_SCHEMA)


def read_kyc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw KYC identity records under the fixed 17-column schema."""
    return read_table(spark, data_dir, "kyc_records", KYC_SCHEMA)


def read_json(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False) -> DataFrame:
    """A JSON directory under a declared schema; one record per line unless ``multiline``."""
    return spark.read.schema(schema).option("multiLine", multiline).json(path)


def read_layer(spark: SparkSession, path: str, start=None, end=None, date_column: str = "event_date") -> DataFrame:
    """A stored layer; a date range on its partition column prunes partitions at planning time."""
    df = spark.read.parquet(path)
    if start is not None:
        df = df.where(F.col(date_column) >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col(date_column) <= F.lit(end).cast("date"))
    return df


def read_credit_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A credit export in CSV whose first line is a banner and second the header.

    Both lines are dropped by content rather than position, so the read stays
    parallel over many files.
    """
    names = [f.name for f in schema.fields]
    lines = spark.read.text(path)
    first_field = F.lower(F.trim(F.split(F.col("value"), ",").getItem(0)))
    data = lines.where(F.col("value").rlike(r"^\s*-?[0-9]")).where(first_field != names[0].lower())
    parsed = data.select(F.from_csv(F.col("value"), schema.simpleString().replace("struct<", "").rstrip(">").replace(":", " ")).alias("r"))
    return parsed.select(*[F.col(f"r.{n}").alias(n) for n in names])
