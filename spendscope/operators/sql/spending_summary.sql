SELECT account_id,
       category,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS total,
       count(amount) AS transactions,
       CASE WHEN count(amount) > 0
            THEN CAST(coalesce(sum(amount), 0) AS DOUBLE) / count(amount) END AS avg_per_transaction
FROM ledger
WHERE category IS NOT NULL
GROUP BY account_id, category
