"""Plain-text report files: each report preceded by a heading line naming its account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HEADING = "### account_id="

# Reports per file, so that reading a whole file back stays small.
REPORTS_PER_FILE = 10_000


def write_reports(reports: DataFrame, path: str) -> None:
    """Write ``(account_id, report)`` rows as UTF-8 text files under ``path``."""
    lines = reports.select(F.concat(F.lit(HEADING), F.col("account_id").cast("string"), F.lit("\n"), F.col("report")).alias("value"))
    lines.write.mode("errorifexists").option("maxRecordsPerFile", REPORTS_PER_FILE).text(path)


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read report files back into ``(account_id, report)`` rows."""
    files = spark.read.text(path, wholetext=True)
    pieces = files.select(F.explode(F.split(F.col("value"), f"(?m)^{HEADING}")).alias("piece")).where(F.col("piece") != "")
    pattern = r"(?s)^(-?\d+)\n(.*)\n$"
    return pieces.select(
        F.regexp_extract("piece", pattern, 1).cast("bigint").alias("account_id"),
        F.regexp_extract("piece", pattern, 2).alias("report"),
    )


def newest_reports(spark: SparkSession, exported: str, updates: str) -> DataFrame:
    """The reports of an export with those of a later folder of updates in their place or added."""
    later = read_reports(spark, updates)
    return read_reports(spark, exported).join(later, "account_id", "left_anti").unionByName(later)
