"""Trend-line forecasts of monthly spending per account and per category.

An account's series is its monthly totals over the months it has dated rows,
in order, numbered ``x = 0..n-1`` with gaps closed up.  One grouped aggregate
of exact integer moments (see ``spendscope.functions.fit``) gives the mean,
spread, slope, intercept and residual spread; the forecasts, bands and
summaries are then row-wise expressions on that one row per account.  Windows
here run over an account's months, a few dozen rows, never over transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.functions.fit import fit_columns, moment_aggs, predict_at
from spendscope.policy import DEFAULT_POLICY, KNOWN_CATEGORIES, Policy

_CENTS = "decimal(38,0)"


def _check_horizon(horizon: int) -> None:
    if horizon < 1:
        raise ValueError("forecast horizon must be at least 1")


def month_index(monthly: DataFrame) -> DataFrame:
    """Each observed month's position 0..n-1 within its account, and the account's last month."""
    order = Window.partitionBy("account_id").orderBy("month")
    whole = Window.partitionBy("account_id")
    return monthly.select(
        "account_id",
        "month",
        "total",
        (F.row_number().over(order) - 1).cast("bigint").alias("x"),
        F.max("month").over(whole).alias("last_month"),
    )


def account_fit(indexed: DataFrame) -> DataFrame:
    """One row per account: series moments, statistics, the fitted line and its residual spread."""
    series = indexed.withColumn("cents", (F.col("total") * 100).cast(_CENTS))
    agg = series.groupBy("account_id").agg(
        *moment_aggs("x", "cents"),
        F.max("last_month").alias("last_month"),
        F.max_by("total", "month").alias("last_total"),
        F.max("total").alias("max_total"),
        F.min_by("month", F.struct(-F.col("total"), F.col("month"))).alias("max_month"),
        F.min("total").alias("min_total"),
        F.min_by("month", F.struct(F.col("total"), F.col("month"))).alias("min_month"),
    )
    cols = fit_columns("n")
    return agg.select(
        "account_id",
        F.col("n").alias("n_months"),
        "last_month",
        "last_total",
        "sc",
        cols["mean"].alias("avg_historical"),
        cols["std_dev"].alias("std_dev"),
        "max_total",
        "max_month",
        "min_total",
        "min_month",
        cols["slope"].alias("slope"),
        cols["intercept"].alias("intercept"),
        cols["sigma"].alias("confidence_std"),
    )


def linear_trend(fit: DataFrame) -> DataFrame:
    """Least-squares slope and intercept of monthly totals against position (two months or more)."""
    return fit.where(F.col("n_months") >= 2).select("account_id", "n_months", "slope", "intercept")


def residual_std(fit: DataFrame) -> DataFrame:
    """Population standard deviation of the line's residuals (divisor n)."""
    return fit.where(F.col("n_months") >= 2).select("account_id", "confidence_std")


def monthly_statistics(fit: DataFrame) -> DataFrame:
    """Mean and population std-dev of monthly totals, and the highest and lowest month."""
    return fit.where(F.col("n_months") >= 1).select(
        "account_id", "avg_historical", "std_dev", "max_total", "max_month", "min_total", "min_month"
    )


def _trend_label(slope, policy: Policy):
    cut = float(policy.trend_cutoff)
    return F.when(slope > cut, "increasing").when(slope < -cut, "decreasing").otherwise("stable")


def _trend_pct(fit_slope, sum_cents, avg):
    return F.when(sum_cents == 0, F.lit(0.0)).otherwise(fit_slope / avg * 100.0)


def trend_classification(fit: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``increasing`` / ``decreasing`` beyond an absolute slope cut-off, else ``stable``."""
    return fit.where(F.col("n_months") >= 2).select(
        "account_id",
        "slope",
        _trend_label(F.col("slope"), policy).alias("trend"),
        _trend_pct(F.col("slope"), F.col("sc"), F.col("avg_historical")).alias("trend_pct"),
    )


def _horizons(policy: Policy):
    _check_horizon(policy.horizon)
    return F.explode(F.sequence(F.lit(1), F.lit(policy.horizon))).alias("horizon")


def spend_forecast(fit: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Projection ``h`` months past the last observed month, never below zero.

    Positions continue the closed-up index (``n - 1 + h``); labels follow the calendar.
    """
    base = fit.where(F.col("n_months") >= 2).select("*", _horizons(policy))
    predicted = predict_at(F.col("slope"), F.col("intercept"), (F.col("n_months") - 1 + F.col("horizon")).cast("double"))
    return base.select(
        "account_id",
        F.col("horizon").cast("int").alias("horizon"),
        F.add_months("last_month", F.col("horizon")).alias("month"),
        predicted.alias("predicted"),
        (predicted - F.col("avg_historical")).alias("delta_vs_avg"),
    )


def _prediction_array(policy: Policy):
    _check_horizon(policy.horizon)
    return F.transform(
        F.sequence(F.lit(1), F.lit(policy.horizon)),
        lambda h: predict_at(F.col("slope"), F.col("intercept"), (F.col("n_months") - 1 + h).cast("double")),
    )


def forecast_summary(fit: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Mean of the clamped predictions and its change from the historical mean."""
    preds = _prediction_array(policy)
    mean_pred = F.aggregate(preds, F.lit(0.0), lambda acc, v: acc + v) / float(policy.horizon)
    return fit.where(F.col("n_months") >= 2).select(
        "account_id",
        mean_pred.alias("avg_predicted"),
        "avg_historical",
        (mean_pred - F.col("avg_historical")).alias("predicted_change"),
    )


def forecast_band(fit: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The last actual month then the forecasts, each with a lower and upper band.

    The half-width is ``1.5 σ`` of the residuals, or 10% of the largest of the
    account's values when the fit is perfect (σ exactly 0).
    """
    preds = _prediction_array(policy)
    values = F.concat(F.array(F.col("last_total").cast("double")), preds)
    base = fit.where(F.col("n_months") >= 2).select(
        "account_id", "last_month", "confidence_std", F.posexplode(values).alias("horizon", "value"),
        F.array_max(values).alias("largest"),
    )
    sigma_band = F.col("confidence_std") > 0
    half = F.when(sigma_band, F.col("confidence_std") * policy.band_sigmas).otherwise(
        F.col("largest") * policy.band_fallback
    )
    return base.select(
        "account_id",
        F.col("horizon").cast("int").alias("horizon"),
        F.add_months("last_month", F.col("horizon")).alias("month"),
        "value",
        F.greatest(F.col("value") - half, F.lit(0.0)).alias("lower"),
        (F.col("value") + half).alias("upper"),
        F.when(sigma_band, F.lit("sigma")).otherwise(F.lit("fallback")).alias("band_kind"),
    )


def forecast_overview(fit: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The forecast stage as one row per account with a fitted line."""
    preds = _prediction_array(policy)
    mean_pred = F.aggregate(preds, F.lit(0.0), lambda acc, v: acc + v) / float(policy.horizon)
    return fit.where(F.col("n_months") >= 2).select(
        "account_id",
        "n_months",
        "last_month",
        "avg_historical",
        "std_dev",
        "slope",
        "intercept",
        "confidence_std",
        _trend_label(F.col("slope"), policy).alias("trend"),
        _trend_pct(F.col("slope"), F.col("sc"), F.col("avg_historical")).alias("trend_pct"),
        preds.alias("predictions"),
        mean_pred.alias("avg_predicted"),
        (mean_pred - F.col("avg_historical")).alias("predicted_change"),
    )


def category_forecast(totals: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each category's own trend line, projected from the account's last observed month.

    A category is fitted on the months where it has rows (two or more), so its
    forecasts need not add up to the account's.
    """
    _check_horizon(policy.horizon)
    dated = totals.where(F.col("month").isNotNull())
    last = dated.groupBy("account_id").agg(F.max("month").alias("last_month"))
    cat_months = dated.where(F.col("category").isNotNull()).select("account_id", "category", "month", "total")
    order = Window.partitionBy("account_id", "category").orderBy("month")
    indexed = cat_months.withColumn("x", F.row_number().over(order) - 1).withColumn(
        "cents", (F.col("total") * 100).cast(_CENTS)
    )
    agg = indexed.groupBy("account_id", "category").agg(*moment_aggs("x", "cents"))
    cols = fit_columns("n")
    fitted = agg.where(F.col("n") >= 2).select(
        "account_id", "category", "n", cols["slope"].alias("slope"), cols["intercept"].alias("intercept")
    )
    per_h = fitted.join(last, "account_id").select("*", _horizons(policy))
    return per_h.select(
        "account_id",
        "category",
        F.col("horizon").cast("int").alias("horizon"),
        F.add_months("last_month", F.col("horizon")).alias("month"),
        predict_at(F.col("slope"), F.col("intercept"), (F.col("n") - 1 + F.col("horizon")).cast("double")).alias(
            "predicted"
        ),
    )


def category_forecast_pivot(category_forecasts: DataFrame, categories=KNOWN_CATEGORIES) -> DataFrame:
    """Forecast months as rows and one column per known category; other labels in a map.

    The column set is fixed by the caller's category list, so no job runs to
    discover it, and labels outside the list are kept in ``other_categories``
    rather than dropped.
    """
    known = list(categories)
    is_known = F.col("category").isin(*known)
    wide = category_forecasts.groupBy("account_id", "month").agg(
        *[F.max(F.when(F.col("category") == c, F.col("predicted"))).alias(c) for c in known],
        F.map_from_entries(
            F.array_sort(F.collect_list(F.when(~is_known, F.struct("category", "predicted"))))
        ).alias("other_categories"),
    )
    return wide.select("account_id", "month", *[F.col(f"`{c}`") for c in known], "other_categories")


def forecast_backtest(indexed: DataFrame) -> DataFrame:
    """For each month from the third on, the line fitted to the months before it against the actual.

    Prefix moments come from running sums over the account's months, so every
    prefix fit costs one window pass instead of one aggregate per prefix.
    """
    before = Window.partitionBy("account_id").orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("account_id")
    series = indexed.withColumn("cents", (F.col("total") * 100).cast(_CENTS))
    xc = F.col("x").cast(_CENTS)
    cc = F.col("cents")
    prefix = series.select(
        "account_id",
        "month",
        "x",
        "total",
        F.count(F.lit(1)).over(whole).alias("n_all"),
        F.col("x").alias("n"),
        F.sum(xc).over(before).cast(_CENTS).alias("sx"),
        F.sum(xc * xc).over(before).cast(_CENTS).alias("sxx"),
        F.sum(cc).over(before).cast(_CENTS).alias("sc"),
        F.sum(cc * cc).over(before).cast(_CENTS).alias("scc"),
        F.sum(xc * cc).over(before).cast(_CENTS).alias("sxc"),
    )
    cols = fit_columns("n")
    eligible = prefix.where((F.col("n_all") >= 3) & (F.col("x") >= 2))
    predicted = predict_at(cols["slope"], cols["intercept"], F.col("x").cast("double"))
    return eligible.select(
        "account_id",
        "month",
        F.col("x").cast("bigint").alias("n_fit"),
        predicted.alias("predicted"),
        F.col("total").alias("actual"),
        (predicted - F.col("total").cast("double")).alias("error"),
    )


FORECAST_OVERVIEW_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("n_months", T.LongType()),
        T.StructField("last_month", T.DateType()),
        T.StructField("avg_historical", T.DoubleType()),
        T.StructField("std_dev", T.DoubleType()),
        T.StructField("slope", T.DoubleType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("confidence_std", T.DoubleType()),
        T.StructField("trend", T.StringType()),
        T.StructField("trend_pct", T.DoubleType()),
        T.StructField("predictions", T.ArrayType(T.DoubleType())),
        T.StructField("avg_predicted", T.DoubleType()),
        T.StructField("predicted_change", T.DoubleType()),
    ]
)
