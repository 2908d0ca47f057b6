"""Readers for the input tables, with their fixed schemas.

Each reader takes the folder holding ``<name>.parquet`` and selects the
columns by name, so a wider file still loads and a missing column fails at
once.  Parquet scans prune columns and push filters down on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("category", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

PROFILES_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("monthly_income", T.DecimalType(18, 2)),
        T.StructField("financial_goals", T.StringType()),
        T.StructField("risk_tolerance", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

QUESTIONS_SCHEMA = T.StructType(
    [
        T.StructField("question_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("asked_at", T.TimestampNTZType()),
        T.StructField("question", T.StringType()),
    ]
)

UPLOADS_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

RULES_SCHEMA = T.StructType(
    [
        T.StructField("priority", T.IntegerType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("min_amount", T.DecimalType(18, 2)),
        T.StructField("max_amount", T.DecimalType(18, 2)),
        T.StructField("category", T.StringType()),
    ]
)

SCHEMAS = {
    "ledger": LEDGER_SCHEMA,
    "profiles": PROFILES_SCHEMA,
    "questions": QUESTIONS_SCHEMA,
    "uploads": UPLOADS_SCHEMA,
    "statement_uploads": UPLOADS_SCHEMA,
    "category_rules": RULES_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``folder/name.parquet`` and return its columns in schema order, cast to type."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ledger")


def read_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The profiles, to be joined by sorting, never by broadcast.

    Spark goes by the size of the compressed files, which says little about the
    rows in memory, and nothing about the nine budget lines made of each.
    """
    return read_table(spark, folder, "profiles").hint("merge")


def read_questions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "questions")


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "uploads")


def read_statement_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "statement_uploads")


def read_rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "category_rules")
