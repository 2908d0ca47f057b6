WITH g AS (
    SELECT account_id, category, count(*) AS n,
           quantile_cont(CAST(amount * 100 AS DOUBLE), 0.25) AS q1c,
           quantile_cont(CAST(amount * 100 AS DOUBLE), 0.75) AS q3c
    FROM ledger WHERE category IS NOT NULL
    GROUP BY account_id, category
    HAVING count(*) >= 3
)
SELECT account_id, category, n, q1c / 100 AS q1, q3c / 100 AS q3,
       (q3c + 1.5 * (q3c - q1c)) / 100 AS upper_fence
FROM g
