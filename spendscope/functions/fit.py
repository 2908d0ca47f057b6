"""Least-squares line fits of monthly totals from exact integer moments.

A series is a set of points ``(x, c)`` with ``x = 0..n-1`` its position and
``c`` its total in whole cents.  The sums ``n, Σx, Σx², Σc, Σc², Σxc`` are
exact decimals, so the slope, the mean and the residual spread come out of
one aggregate with no rounding until the last division; a perfect fit
(every two-month series, for one) has a residual spread of exactly 0.

    Dx = n·Σx² − (Σx)²      Dy = n·Σc² − (Σc)²      N = n·Σxc − Σx·Σc
    mean  = Σc / n / 100                 std_dev = sqrt(Dy) / n / 100
    slope = N / Dx / 100                 intercept = mean − slope·(n − 1)/2
    residual σ = sqrt((Dy·Dx − N²) / Dx) / n / 100
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BIG = "decimal(38,0)"


def moment_aggs(x: str = "x", cents: str = "cents") -> list[Column]:
    """Aggregate expressions for the six exact sums of a series."""
    xc = F.col(x).cast(_BIG)
    cc = F.col(cents).cast(_BIG)
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum(xc).cast(_BIG).alias("sx"),
        F.sum(xc * xc).cast(_BIG).alias("sxx"),
        F.sum(cc).cast(_BIG).alias("sc"),
        F.sum(cc * cc).cast(_BIG).alias("scc"),
        F.sum(xc * cc).cast(_BIG).alias("sxc"),
    ]


def fit_columns(n: str = "n") -> dict[str, Column]:
    """Mean, population std-dev, slope, intercept and residual σ from the sums.

    Slope, intercept and σ are null for fewer than two points.
    """
    nn = F.col(n).cast(_BIG)
    dx = (nn * F.col("sxx") - F.col("sx") * F.col("sx")).cast(_BIG)
    dy = (nn * F.col("scc") - F.col("sc") * F.col("sc")).cast(_BIG)
    cov = (nn * F.col("sxc") - F.col("sx") * F.col("sc")).cast(_BIG)
    nd = F.col(n).cast("double")
    mean = F.col("sc").cast("double") / nd / 100.0
    std = F.sqrt(dy.cast("double")) / nd / 100.0
    ok = F.col(n) >= 2
    slope = F.when(ok, cov.cast("double") / dx.cast("double") / 100.0)
    intercept = F.when(ok, mean - slope * (nd - 1.0) / 2.0)
    resid_num = (dy * dx - cov * cov).cast(_BIG)
    sigma = F.when(ok, F.sqrt(resid_num.cast("double") / dx.cast("double")) / nd / 100.0)
    return {"mean": mean, "std_dev": std, "slope": slope, "intercept": intercept, "sigma": sigma}


def predict_at(slope: Column, intercept: Column, position: Column) -> Column:
    """The line's value at a position, never below zero (null stays null)."""
    value = slope * position + intercept
    return F.when(value.isNull(), None).otherwise(F.greatest(value, F.lit(0.0)))
