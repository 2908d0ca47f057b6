SELECT account_id,
       CAST(date_trunc('month', date) AS DATE) AS month,
       category,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS total,
       count(*) AS n_rows,
       count(amount) AS n_amounts,
       min(date) AS first_date,
       max(date) AS last_date
FROM ledger
GROUP BY account_id, CAST(date_trunc('month', date) AS DATE), category
