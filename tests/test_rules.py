"""Rule labels from the index against a comparison of every rule with every description."""

import datetime as dt
import random
import tempfile
import time
from decimal import Decimal

import duckdb
import pytest

from spendscope.operators.categorize import RuleIndex, categorize_transactions
from spendscope.operators.rule_learning import rule_candidates, unruled_labels
from spendscope.operators.sql import load
from spendscope.sources.tables import LEDGER_SCHEMA, RULES_SCHEMA
from tests.oracle import assert_same

NOW = dt.datetime(2025, 1, 1)


def _rows(draw, n):
    """Made-up transactions whose descriptions hold keywords of the rules below."""
    parts = ["Café", "GAS", "rent", "ÉCLAIR", "日本語", "a", "%", "_x", "store 12", "  ", "straße", "🙂"]
    found = [(i, 1, None, draw.choice([None, 5, 19, 20, 150, -3]), "x", " ".join(draw.choices(parts + [f"K{draw.randint(0, 60_000)}y"], k=draw.randint(0, 4))), NOW) for i in range(n)]
    return found + [(n, 1, None, 1, "x", None, NOW), (n + 1, 1, None, None, None, "gas " * 3000 + "k77y", NOW)]


def _compare(spark, rules, rows):
    def money(value):
        return None if value is None else Decimal(value)

    ledger = spark.createDataFrame([(*r[:3], money(r[3]), *r[4:]) for r in rows], LEDGER_SCHEMA)
    table = spark.createDataFrame([(*r[:2], money(r[2]), money(r[3]), r[4]) for r in rules], RULES_SCHEMA)
    folder = tempfile.mkdtemp(prefix="spendscope-rules-")
    con = duckdb.connect()
    for name, df in (("ledger", ledger), ("category_rules", table)):
        df.write.parquet(f"{folder}/{name}")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}/*.parquet')")
    assert_same(categorize_transactions(ledger, table), con.sql(load("categorize_transactions")).to_arrow_table().to_pandas())


def test_fifty_thousand_rules(spark):
    draw = random.Random(3)
    rules = [(i, f"k{i}Y", None, None, f"category {i % 9}") for i in range(50_000)]
    rules += [(60_000, "a", 10, None, "short"), (60_001, "日本", None, 19, "two"), (-1, "store 12", 20, 150, "bounds"), (60_002, "straße", None, None, "ß")]
    _compare(spark, rules, _rows(draw, 2000))


@pytest.mark.parametrize("broadcast", [0, 500_000])
def test_few_rules_and_ties(spark, monkeypatch, broadcast):
    monkeypatch.setattr("spendscope.operators.categorize.BROADCAST_RULES", broadcast)
    rules = [(5, "gas", 6, None, "later"), (2, "GAS", None, 5, "low"), (9, "", None, None, "any text"), (3, "_", None, None, "literal"), (4, "%", None, None, "sign")]
    _compare(spark, rules, _rows(random.Random(1), 300))


def test_no_rules(spark):
    rows = spark.createDataFrame([("gas", 1), (None, None)], "description string, amount int")
    labels = RuleIndex(spark.createDataFrame([], RULES_SCHEMA)).label(rows).collect()
    assert [r["predicted_category"] for r in labels] == ["Others", "Others"]


def test_labelling_takes_time_in_proportion_to_the_description(spark):
    rules = spark.createDataFrame([(1, "cinema", None, None, "Entertainment")], RULES_SCHEMA)
    rows = spark.createDataFrame([("ticket " * 60_000 + "CINEMA", 1)], "description string, amount int")
    index, start = RuleIndex(rules), time.monotonic()
    assert [r["predicted_category"] for r in index.label(rows).collect()] == ["Entertainment"]
    assert time.monotonic() - start < 20  # counting from the start of the text for each place takes minutes


def test_words_of_long_descriptions_are_learnt_in_proportionate_time(spark):
    rules = spark.createDataFrame([(1, "cinema", None, None, "Entertainment")], RULES_SCHEMA)
    rows = spark.createDataFrame([(1, "Shopping", "Kiosk " * 60_000, 1)], "account_id long, category string, description string, amount int")
    start = time.monotonic()
    found = rule_candidates(unruled_labels(rows, rules)).collect()
    assert [tuple(r) for r in found] == [("kiosk", "Shopping", 1, 1, 1)]
    assert time.monotonic() - start < 30  # counting from the start of the text for each place takes minutes
