"""Keywords that would extend the category rules, learnt from transactions that no rule matches.

A word is a longest run of letters in a description.  As the keyword of a rule
it would also match inside longer words, so its figures cover those too.  Which
words hold which others is found through the index that serves rule matching,
with the words themselves in the place of the rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.operators.categorize import RuleIndex
from spendscope.policy import DEFAULT_POLICY, Policy


def unruled_labels(current: DataFrame, rules: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How often each account gave a standard category to a description that no rule matches."""
    labelled = current.where(F.col("category").isin(*policy.known_categories) & F.col("description").isNotNull())
    unruled = RuleIndex(rules).unmatched(labelled)
    return unruled.groupBy(F.lower("description").alias("text"), "account_id", "category").agg(F.count("*").alias("n"))


def _containing(words: DataFrame) -> DataFrame:
    """Each ``word`` with every word that is a ``part`` of it, itself included."""
    unbounded = F.lit(None).cast("decimal(18,2)")
    index = RuleIndex(
        words.select(
            F.lit(0).alias("priority"),
            F.col("word").alias("keyword"),
            unbounded.alias("min_amount"),
            unbounded.alias("max_amount"),
            F.col("word").alias("category"),
        )
    )
    found = index.matches(words.select(F.col("word").alias("text")))
    return found.select(F.col("text").alias("word"), F.explode("rules.category").alias("part"))


def rule_candidates(labels: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per word, the category most often given where it occurs, and how far people agree.

    ``labels`` comes from ``unruled_labels``.  On a tie the category that is
    first in binary order wins.  All categories are counted side by side, so
    that accounts and transactions need no separate passes.
    """
    words_of = F.array_distinct(F.regexp_extract_all("text", F.lit(r"\p{L}+"), F.lit(0)))
    spoken = labels.select("text").distinct().select("text", F.explode(words_of).alias("word"))
    parts = spoken.join(_containing(spoken.select("word").distinct()), "word").select("text", "part").distinct()
    names = sorted(policy.known_categories, key=lambda name: name.encode())
    counted = [f"n{i}" for i in range(len(names))]
    by_account = labels.join(parts, "text").groupBy("part", "account_id").agg(
        *(F.sum(F.when(F.col("category") == name, F.col("n")).otherwise(0)).alias(c) for name, c in zip(names, counted))
    )
    by_word = by_account.groupBy("part").agg(F.count("*").alias("n_accounts"), *(F.sum(c).alias(c) for c in counted))
    choices = [F.struct(F.col(c).alias("n"), F.lit(-i).alias("order"), F.lit(name).alias("category")) for i, (name, c) in enumerate(zip(names, counted))]
    return by_word.withColumn("best", F.array_max(F.array(*choices))).select(
        F.col("part").alias("word"),
        "best.category",
        sum((F.col(c) for c in counted[1:]), F.col(counted[0])).alias("n_transactions"),
        F.col("best.n").alias("n_agree"),
        "n_accounts",
    )
