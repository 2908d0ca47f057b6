WITH cur AS (
    SELECT DISTINCT ON (txn_id) * FROM ledger ORDER BY txn_id, loaded_at DESC
), comparable AS (
    SELECT * FROM cur WHERE date IS NOT NULL AND amount IS NOT NULL
), sizes AS (
    SELECT account_id, date, amount, count(*) AS n_same
    FROM comparable GROUP BY account_id, date, amount HAVING count(*) > 1
)
SELECT c.account_id, c.txn_id, c.date, c.amount, c.description, c.category, s.n_same
FROM comparable c JOIN sizes s USING (account_id, date, amount)
