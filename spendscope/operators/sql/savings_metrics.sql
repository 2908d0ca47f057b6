WITH ov AS (
    SELECT account_id,
           count(DISTINCT date_trunc('month', date)) AS n_months,
           CAST(sum(amount) FILTER (WHERE date IS NOT NULL) AS DOUBLE) AS dated_total
    FROM ledger GROUP BY account_id
), elig AS (
    SELECT o.account_id, p.monthly_income,
           coalesce(o.dated_total, 0) / o.n_months AS avg_monthly
    FROM ov o JOIN profiles p USING (account_id)
    WHERE o.n_months >= 1 AND p.monthly_income IS NOT NULL
), cma AS (
    SELECT l.account_id, l.category, CAST(coalesce(sum(l.amount), 0) AS DOUBLE) / o.n_months AS monthly_actual
    FROM ledger l JOIN ov o USING (account_id)
    WHERE l.category IS NOT NULL AND o.n_months >= 1
    GROUP BY l.account_id, l.category, o.n_months
), variance AS (
    SELECT account_id, category,
           coalesce(max(monthly_actual), 0) AS monthly_actual,
           coalesce(max(recommended), 0) AS recommended
    FROM (
        SELECT account_id, category, monthly_actual, NULL::DOUBLE AS recommended FROM cma
        WHERE account_id IN (SELECT account_id FROM elig)
        UNION ALL
        SELECT account_id, category, NULL::DOUBLE, recommended FROM alloc
        WHERE account_id IN (SELECT account_id FROM elig)
    ) GROUP BY account_id, category
)
SELECT account_id, monthly_income, avg_monthly,
       CAST(monthly_income AS DOUBLE) - avg_monthly AS monthly_savings,
       CASE WHEN monthly_income = 0 THEN 0.0
            ELSE (CAST(monthly_income AS DOUBLE) - avg_monthly) / CAST(monthly_income AS DOUBLE) * 100 END AS savings_rate,
       (CAST(monthly_income AS DOUBLE) - avg_monthly) * 12 AS annual_savings
FROM elig
