"""CSV source: header binding by name, validation before casting, strict value parsing."""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from spendscope.sources import expense_csv as csvsrc
from spendscope.sources.tables import read_ledger


def _write(text):
    folder = tempfile.mkdtemp(prefix="spendscope-csv-")
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    return folder


def test_round_trip_of_the_ledger(spark, sf0001):
    ledger = read_ledger(spark, sf0001)
    folder = os.path.join(tempfile.mkdtemp(prefix="spendscope-csv-"), "out")
    csvsrc.write_expense_csv(ledger, folder, ("description", "category", "account_id", "txn_id", "date", "amount"))
    back = csvsrc.load_expense_csv(spark, folder)
    cols = ["account_id", "txn_id", "date", "amount", "category", "description"]
    # Empty strings and nulls both read back as null, as the file format cannot tell them apart.
    original = ledger.select(
        *[F.nullif(F.col(c), F.lit("")).alias(c) if c in ("category", "description") else F.col(c) for c in cols]
    )
    assert back.select(*cols).exceptAll(original).count() == 0
    assert original.exceptAll(back.select(*cols)).count() == 0


def test_written_files_stay_small_enough_for_one_task(spark, monkeypatch):
    monkeypatch.setattr(csvsrc, "ROWS_PER_FILE", 10)
    folder = os.path.join(tempfile.mkdtemp(prefix="spendscope-csv-"), "out")
    csvsrc.write_expense_csv(spark.range(0, 35, 1, 1).withColumnRenamed("id", "txn_id"), folder, ("txn_id",))
    assert len([name for name in os.listdir(folder) if name.endswith(".csv")]) == 4
    assert csvsrc.read_expense_csv(spark, folder).count() == 35


def test_reordered_header_blanks_and_rounding(spark):
    # Made-up expense file for this test.
    folder = _write('category,description,notes,date,amount\nFood,"Cafe, ""the"" best",x,2025-02-03, 12.345 \nRent,,y,,\n')
    rows = csvsrc.load_expense_csv(spark, folder, account_id=7).orderBy("category").collect()
    assert [(r["account_id"], r["date"], r["amount"], r["category"], r["description"]) for r in rows] == [
        (7, dt.date(2025, 2, 3), D("12.35"), "Food", 'Cafe, "the" best'),
        (7, None, None, "Rent", None),
    ]


def test_verdicts(spark):
    missing = csvsrc.read_expense_csv(spark, _write("date,category\n2025-01-01,Food\n"))
    assert csvsrc.validate_ledger(missing).first()["message"] == "Missing required columns: amount, description"
    empty = csvsrc.read_expense_csv(spark, _write("date,amount,category,description\n"))
    assert csvsrc.validate_ledger(empty).first()["message"] == "File contains no data rows."
    with pytest.raises(ValueError, match="Missing required columns"):
        csvsrc.normalize_ledger(missing)


def test_unparseable_amount_fails_the_load(spark):
    folder = _write('date,amount,category,description\n2025-01-01,"$1,500.00",Housing,Rent\n')
    with pytest.raises(Exception, match="unparseable amount"):
        csvsrc.load_expense_csv(spark, folder, account_id=1).collect()
