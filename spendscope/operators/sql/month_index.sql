WITH s AS (
    SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS total
    FROM ledger WHERE date IS NOT NULL GROUP BY 1, 2
)
SELECT account_id, month, total,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY month) - 1 AS BIGINT) AS x,
       max(month) OVER (PARTITION BY account_id) AS last_month
FROM s
