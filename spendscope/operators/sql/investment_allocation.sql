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
), portfolio(risk, position, asset, weight) AS (
    VALUES ('conservative', 1, 'High-Yield Savings/CDs', 0.50), ('conservative', 2, 'Bond Index Funds', 0.40),
           ('conservative', 3, 'Stock Index Funds', 0.10), ('moderate', 1, 'Stock Index Funds', 0.60),
           ('moderate', 2, 'Bond Index Funds', 0.30), ('moderate', 3, 'Cash Reserve', 0.10),
           ('aggressive', 1, 'Growth ETFs', 0.70), ('aggressive', 2, 'Individual Stocks', 0.20),
           ('aggressive', 3, 'Alternatives', 0.10)
), inv AS (
    SELECT e.account_id,
           CASE WHEN p.risk_tolerance IN ('conservative', 'moderate', 'aggressive') THEN p.risk_tolerance
                ELSE 'moderate' END AS risk,
           greatest((CAST(e.monthly_income AS DOUBLE) - e.avg_monthly) * 0.7, 0.0) AS investable_monthly
    FROM elig e JOIN profiles p USING (account_id)
)
SELECT i.account_id, CAST(f.position AS INTEGER) AS position, i.risk, f.asset, CAST(f.weight AS DOUBLE) AS weight,
       i.investable_monthly, i.investable_monthly * CAST(f.weight AS DOUBLE) AS monthly_amount
FROM inv i JOIN portfolio f USING (risk)
