SELECT account_id, CAST(rank AS INTEGER) AS rank, txn_id, date, amount, category, description
FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY amount DESC, txn_id, loaded_at) AS rank
    FROM ledger WHERE amount IS NOT NULL
)
WHERE rank <= 5
