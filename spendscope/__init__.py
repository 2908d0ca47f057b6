"""Household spending analytics for many accounts at once, on Spark.

Given a transaction ledger, account profiles, chat questions, uploaded expense
files and a keyword rule table, the package computes per-account spending
summaries, outliers, goal-aware budgets, overspending, savings and investment
figures, trend-line forecasts, rule-based and learned transaction categories,
and plain-text reports.  Every operator is a DataFrame -> DataFrame function
built from Spark's own functions, so the same code serves one household or a
whole customer base.
"""

__version__ = "0.1.0"
