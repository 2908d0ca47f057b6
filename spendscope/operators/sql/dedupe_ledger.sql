SELECT DISTINCT ON (txn_id) txn_id, account_id, date, amount, category, description, loaded_at
FROM ledger
ORDER BY txn_id, loaded_at DESC
