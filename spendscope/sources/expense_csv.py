"""Expense CSV files on storage: read with Spark's CSV reader, bound by header name.

The files carry the columns ``date, amount, category, description`` in any
order (other columns are ignored); files read together share one header.
Every column is read as text, the required ones are checked before anything
is cast, and then dates (``YYYY-MM-DD``) and amounts are parsed strictly:
a blank value becomes null, while a non-blank value that does not parse
fails the load.  Amounts round to cents half away from zero.  Ledger keys
are added when the files have none: the account id given by the caller and
a generated transaction id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REQUIRED_COLUMNS = ("amount", "category", "date", "description")

# Rows per written file.  Quoted fields may hold line breaks, so a file can only be read whole, by one task.
ROWS_PER_FILE = 500_000

_DATE_RE = r"^\d{4}-\d{2}-\d{2}\z"
_AMOUNT_RE = r"^-?\d+(\.\d+)?\z"


def read_expense_csv(spark: SparkSession, path: str) -> DataFrame:
    """All columns of the CSV files under ``path``, as text, bound by their header names."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", True)  # quoted fields may hold line breaks
        .option("enforceSchema", False)  # files whose headers differ fail instead of being misread
        .option("mode", "FAILFAST")
        .csv(path)
    )


def validate_ledger(df: DataFrame) -> DataFrame:
    """One row ``(is_valid, message)``: missing required columns first, then an empty table, else OK."""
    spark = df.sparkSession
    missing = sorted(set(REQUIRED_COLUMNS) - set(df.columns))
    if missing:
        message = "Missing required columns: " + ", ".join(missing)
    elif df.isEmpty():
        message = "File contains no data rows."
    else:
        message = "OK"
    return spark.createDataFrame([(message == "OK", message)], "is_valid boolean, message string")


def normalize_ledger(raw: DataFrame, account_id: int | None = None) -> DataFrame:
    """Typed ledger rows from text columns; fails on the first non-blank value that does not parse.

    Raises ``ValueError`` with the validation message when a required column
    is missing or there are no rows.
    """
    verdict = validate_ledger(raw).first()
    if not verdict["is_valid"]:
        raise ValueError(verdict["message"])
    date_raw = F.trim(F.col("date"))
    amount_raw = F.trim(F.col("amount"))
    date_value = F.when(date_raw.rlike(_DATE_RE), F.try_to_date(date_raw, "yyyy-MM-dd"))
    amount_value = F.when(
        amount_raw.rlike(_AMOUNT_RE), F.round(amount_raw.try_cast("decimal(38,17)"), 2).try_cast("decimal(18,2)")
    )
    blank_date = date_raw.isNull() | (date_raw == "")
    blank_amount = amount_raw.isNull() | (amount_raw == "")
    date_checked = F.when(blank_date, F.lit(None).cast("date")).when(date_value.isNotNull(), date_value).otherwise(
        F.raise_error(F.concat(F.lit("unparseable date: "), F.col("date"))).cast("date")
    )
    amount_checked = F.when(blank_amount, F.lit(None).cast("decimal(18,2)")).when(
        amount_value.isNotNull(), amount_value
    ).otherwise(F.raise_error(F.concat(F.lit("unparseable amount: "), F.col("amount"))).cast("decimal(18,2)"))
    account = (
        F.col("account_id").cast("bigint")
        if "account_id" in raw.columns
        else F.lit(account_id).cast("bigint")
    )
    txn = F.col("txn_id").cast("bigint") if "txn_id" in raw.columns else F.monotonically_increasing_id()
    return raw.select(
        account.alias("account_id"),
        txn.alias("txn_id"),
        date_checked.alias("date"),
        amount_checked.alias("amount"),
        F.nullif(F.col("category"), F.lit("")).alias("category"),
        F.nullif(F.col("description"), F.lit("")).alias("description"),
    )


def load_expense_csv(spark: SparkSession, path: str, account_id: int | None = None) -> DataFrame:
    """Read, validate and type the expense CSV files under ``path``."""
    return normalize_ledger(read_expense_csv(spark, path), account_id)


def write_expense_csv(ledger: DataFrame, path: str, columns=("date", "amount", "category", "description")) -> None:
    """Write ledger rows as CSV files with a header, in the given column order."""
    out = ledger.select(*[F.col(c).cast("string").alias(c) for c in columns])
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .csv(path)
    )
