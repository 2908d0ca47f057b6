SELECT account_id,
       CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS total
FROM ledger
WHERE date IS NOT NULL
GROUP BY 1, 2
