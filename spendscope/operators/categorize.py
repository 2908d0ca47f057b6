"""Rule-based transaction categories, for rule tables of any size.

A rule ``(priority, keyword, min_amount, max_amount, category)`` matches a
transaction when the lower-cased keyword is a substring of the lower-cased
description and the amount lies within the inclusive bounds (a null bound is
open; a null amount only meets rules with no bounds).  The matching rule with
the lowest priority number wins; no match gives ``Others``.

Keywords are found through an inverted index.  Each rule is filed under one
short run of characters of its keyword, the one that fewest rules hold.  Every
different description looks up its own runs there, and only the rules that it
finds are compared in full.  The work per description so depends on its length
and its likely matches, not on the number of rules.  Merchants repeat, so
descriptions are matched once each and the result is joined back to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FALLBACK_CATEGORY = "Others"

RUN_LENGTH = 4  # characters of an index entry; a shorter keyword is an entry itself

# An index of up to this many rules (some 50 MB) is sent to every task, a larger one is shuffled.
BROADCAST_RULES = 500_000


def _runs(text: Column, length: Column) -> Column:
    """All substrings of a short ``text`` with ``length`` characters."""
    last = F.length(text) - length + 1
    runs = F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.substring(text, i, length))
    return F.when(last >= 1, runs).otherwise(F.array().cast("array<string>"))


def _runs_of_any(text: Column, length: int) -> Column:
    """All substrings of ``text`` with ``length`` characters, in time in proportion to its length.

    Taking them one by one counts characters from the start of the text each time.
    """
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), F.lit(1))


class RuleIndex:
    """A rule table filed by character runs, ready to label any number of batches."""

    def __init__(self, rules: DataFrame):
        keyed = rules.select("priority", F.lower("keyword").alias("keyword"), "min_amount", "max_amount", "category")
        length = F.least(F.length("keyword"), F.lit(RUN_LENGTH))
        found = keyed.agg(F.count("*").alias("n"), F.collect_set(length).alias("lengths")).first()
        self.lengths = sorted(found["lengths"])
        runs = keyed.select("*", F.explode(F.array_distinct(_runs(F.col("keyword"), length))).alias("run"))
        sizes = runs.groupBy("run").agg(F.count("*").alias("n_rules"))
        rarest = F.min_by("run", F.struct("n_rules", "run")).alias("run")
        self.entries = runs.join(sizes, "run").groupBy(*keyed.columns).agg(rarest)
        if found["n"] <= BROADCAST_RULES:
            self.entries = F.broadcast(self.entries)

    def matches(self, texts: DataFrame) -> DataFrame:
        """For each lower-cased ``text`` with a match, its rules in order of priority."""
        if not self.lengths:
            return texts.select("text", F.array(F.struct(F.lit("").alias("category"))).alias("rules")).where("false")
        runs = F.array_distinct(F.concat(*(_runs_of_any(F.col("text"), n) for n in self.lengths)))
        likely = texts.select("text", F.explode(runs).alias("run")).join(self.entries, "run")
        rule = F.struct("priority", "min_amount", "max_amount", "category")
        matched = likely.where(F.col("text").contains(F.col("keyword")))
        return matched.groupBy("text").agg(F.array_sort(F.collect_list(rule)).alias("rules"))

    def _with_rule(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``_rule``, the first rule that matches, or null."""
        if not self.lengths:
            return rows.withColumn("_rule", F.lit(None).cast("struct<category: string>"))
        keyed = rows.withColumn("_text", F.lower("description"))
        texts = keyed.where(F.col("_text").isNotNull()).select(F.col("_text").alias("text")).distinct()
        found = self.matches(texts).withColumnsRenamed({"text": "_text", "rules": "_rules"})
        amount = F.col("amount")

        def within(rule: Column) -> Column:
            low, high = rule["min_amount"], rule["max_amount"]
            return (low.isNull() | (amount >= low)) & (high.isNull() | (amount <= high))

        first = F.get(F.filter("_rules", within), F.lit(0))
        return keyed.join(found, "_text", "left").withColumn("_rule", first).drop("_text", "_rules")

    def label(self, rows: DataFrame, out: str = "predicted_category") -> DataFrame:
        """``rows`` with the category that the rules give to each ``description`` and ``amount``."""
        category = F.coalesce(F.col("_rule")["category"], F.lit(FALLBACK_CATEGORY))
        return self._with_rule(rows).withColumn(out, category).drop("_rule")

    def unmatched(self, rows: DataFrame) -> DataFrame:
        """The ``rows`` that no rule matches."""
        return self._with_rule(rows).where(F.col("_rule").isNull()).drop("_rule")


def categorize_transactions(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """One label per distinct delivery ``(txn_id, loaded_at)``; the row's own category plays no part."""
    keys = ["txn_id", "loaded_at"]
    deliveries = ledger.select("txn_id", "loaded_at", "account_id", "description", "amount").dropDuplicates(keys)
    return RuleIndex(rules).label(deliveries).select("txn_id", "loaded_at", "account_id", "predicted_category")
