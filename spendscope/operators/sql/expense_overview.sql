WITH m AS (
    SELECT account_id,
           CAST(date_trunc('month', date) AS DATE) AS month,
           coalesce(sum(amount), 0) AS total,
           count(*) AS n_rows,
           min(date) AS first_date,
           max(date) AS last_date
    FROM ledger GROUP BY 1, 2
)
SELECT account_id,
       min(first_date) AS first_date,
       max(last_date) AS last_date,
       CAST(sum(total) AS DECIMAL(38,2)) AS total_spent,
       CAST(sum(n_rows) AS BIGINT) AS n_transactions,
       count(month) AS n_months,
       CASE WHEN count(month) > 0
            THEN CAST(sum(total) FILTER (WHERE month IS NOT NULL) AS DOUBLE) / count(month) END AS avg_monthly
FROM m
GROUP BY account_id
