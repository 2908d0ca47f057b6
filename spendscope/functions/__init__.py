"""Column expressions shared by the operators: formatting, exact rounding and line fits."""

from spendscope.functions.fit import fit_columns, moment_aggs, predict_at

__all__ = [
    "fit_columns",
    "moment_aggs",
    "predict_at",
]
