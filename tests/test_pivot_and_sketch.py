"""The forecast pivot round-trips to the long forecasts; sketch quartiles meet their rank bound."""

import math

from pyspark.sql import functions as F

from spendscope.operators import anomalies as anom
from spendscope.operators import forecast as fc
from spendscope.operators import spending as sp
from spendscope.policy import KNOWN_CATEGORIES
from spendscope.sources.tables import read_ledger


def test_pivot_round_trips_to_long_forecasts(spark, odd_folder):
    totals = sp.account_month_category_totals(read_ledger(spark, odd_folder))
    long = fc.category_forecast(totals)
    wide = fc.category_forecast_pivot(long)
    known = F.array(*[F.struct(F.lit(c).alias("category"), F.col(f"`{c}`").alias("predicted")) for c in KNOWN_CATEGORIES])
    back_known = wide.select("account_id", "month", F.inline(known)).where(F.col("predicted").isNotNull())
    back_other = wide.select("account_id", "month", F.explode("other_categories").alias("category", "predicted"))
    back = back_known.unionByName(back_other)
    want = long.select("account_id", "month", "category", "predicted")
    assert back.count() == want.count()
    assert back.exceptAll(want).count() == 0
    assert wide.select("account_id", "month").distinct().count() == wide.count()


def test_sketch_quartiles_are_amounts_within_the_rank_bound(spark, sf001):
    ledger = read_ledger(spark, sf001)
    approx = {(r["account_id"], r["category"]): (r["q1"], r["q3"]) for r in anom.approx_iqr_fences(ledger).collect()}
    rows = ledger.where(F.col("category").isNotNull() & F.col("amount").isNotNull()).select(
        "account_id", "category", "amount"
    )
    groups = {}
    for r in rows.collect():
        groups.setdefault((r["account_id"], r["category"]), []).append(float(r["amount"]))
    checked = 0
    for key, (q1, q3) in approx.items():
        values = sorted(groups.get(key, []))
        m = len(values)
        if m == 0:
            assert q1 is None and q3 is None
            continue
        slack = math.ceil(0.01 * m)
        for q, p in ((q1, 0.25), (q3, 0.75)):
            target = math.ceil(p * m)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - q) < 1e-9]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (key, q, p)
        checked += 1
    assert checked > 1000
