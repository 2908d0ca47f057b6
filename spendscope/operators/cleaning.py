"""A ledger fit for analysis: each transaction once, under a standard category, unusable ones set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.operators.categorize import RuleIndex
from spendscope.policy import DEFAULT_POLICY, Policy


def _plain(label: Column) -> Column:
    """A label without case and white space, with one spelling of "and"."""
    text = F.regexp_replace(F.regexp_replace(F.lower(label), "&amp;", "&"), r"(?U)\band\b", "&")
    return F.regexp_replace(text, r"(?U)\s+", "")


def standard_category(label: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """The standard category that ``label`` is a spelling of, or null."""
    standard = F.create_map(*[part for c in policy.known_categories for part in (_plain(F.lit(c)), F.lit(c))])
    return F.try_element_at(standard, _plain(label))


def defect(date: Column, amount: Column, loaded_at: Column) -> Column:
    """Why a transaction can't be analysed, or null."""
    return (
        F.when(date.isNull(), "no date")
        .when(amount.isNull(), "no amount")
        .when(date > F.to_date(loaded_at), "dated after it was loaded")
    )


def quarantined(current: DataFrame) -> DataFrame:
    """Current transactions that can't be analysed, each with its ``reason``."""
    reason = defect(F.col("date"), F.col("amount"), F.col("loaded_at"))
    return current.withColumn("reason", reason).where(F.col("reason").isNotNull())


def usable(current: DataFrame) -> DataFrame:
    """Current transactions that can be analysed."""
    return current.where(defect(F.col("date"), F.col("amount"), F.col("loaded_at")).isNull())


def clean_ledger(current: DataFrame, rules: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Usable current transactions under one of the standard categories.

    A given label counts as the standard category that it is a spelling of.
    Transactions with another label or none are labelled by the rules, from
    their description and amount; only those are matched against them.
    """
    known = usable(current).withColumn("given_category", F.col("category")).withColumn("category", standard_category(F.col("category"), policy))
    by_rule = RuleIndex(rules).label(known.where(F.col("category").isNull()).drop("category"), "category")
    columns = ["txn_id", "account_id", "date", "amount", "category", "given_category", "description", "loaded_at"]
    return known.where(F.col("category").isNotNull()).select(*columns).unionByName(by_rule.select(*columns))
