WITH months AS (
    SELECT account_id, count(DISTINCT date_trunc('month', date)) AS n_months
    FROM ledger GROUP BY account_id
), cat AS (
    SELECT account_id, category, coalesce(sum(amount), 0) AS total
    FROM ledger WHERE category IS NOT NULL GROUP BY 1, 2
)
SELECT c.account_id, c.category, CAST(c.total AS DOUBLE) / m.n_months AS monthly_actual
FROM cat c JOIN months m USING (account_id)
WHERE m.n_months >= 1
