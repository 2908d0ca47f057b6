WITH d AS (
    SELECT account_id, count(DISTINCT (txn_id, loaded_at)) AS deliveries, count(DISTINCT txn_id) AS txns
    FROM ledger GROUP BY account_id
)
SELECT l.account_id,
       count(*) AS n_rows,
       count(*) - any_value(d.deliveries) AS n_exact_repeats,
       any_value(d.deliveries) - any_value(d.txns) AS n_superseded,
       count(*) FILTER (WHERE date IS NULL) AS n_null_date,
       count(*) FILTER (WHERE amount IS NULL) AS n_null_amount,
       count(*) FILTER (WHERE category IS NULL) AS n_null_category,
       count(*) FILTER (WHERE category IS NOT NULL AND category NOT IN
           ('Housing', 'Food & Dining', 'Transportation', 'Entertainment', 'Healthcare', 'Utilities',
            'Shopping', 'Education', 'Savings', 'Others')) AS n_unknown_category,
       count(*) FILTER (WHERE date IS NOT NULL AND loaded_at > CAST(date AS TIMESTAMP) + INTERVAL 30 DAY) AS n_late,
       count(*) FILTER (WHERE date IS NOT NULL AND date > CAST(loaded_at AS DATE)) AS n_future_date
FROM ledger l JOIN d USING (account_id)
GROUP BY l.account_id
