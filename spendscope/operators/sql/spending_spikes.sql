WITH months AS (
    SELECT account_id, date_trunc('month', date) AS month, CAST(coalesce(sum(amount), 0) * 100 AS HUGEINT) AS c
    FROM ledger WHERE date IS NOT NULL GROUP BY 1, 2
), fences AS (
    SELECT account_id, count(*) AS n, quantile_cont(CAST(c AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(c AS DOUBLE), 0.75) AS q3
    FROM months GROUP BY 1 HAVING count(*) >= 3
), spikes AS (
    SELECT *, q3 + 1.5 * (q3 - q1) AS fence FROM months JOIN fences USING (account_id) WHERE c > q3 + 1.5 * (q3 - q1)
), split AS (
    SELECT s.account_id, s.month, l.category, any_value(s.c) AS c, any_value(fence) AS fence, any_value(n) AS n,
           CAST(coalesce(sum(amount) FILTER (WHERE date_trunc('month', l.date) = s.month), 0) * 100 AS HUGEINT) AS here,
           CAST(coalesce(sum(amount) FILTER (WHERE date_trunc('month', l.date) <> s.month), 0) * 100 AS HUGEINT) AS elsewhere
    FROM spikes s JOIN ledger l USING (account_id) WHERE l.date IS NOT NULL GROUP BY 1, 2, 3
)
SELECT account_id, CAST(month AS DATE) AS month, category, CAST(CAST(c AS DECIMAL(38,2)) / 100 AS DECIMAL(38,2)) AS month_total,
       fence / 100 AS upper_fence, elsewhere / (n - 1) / 100 AS usual, (here * (n - 1) - elsewhere) / (n - 1) / 100 AS excess
FROM split
