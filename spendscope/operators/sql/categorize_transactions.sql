WITH d AS (
    SELECT DISTINCT txn_id, loaded_at, account_id, description, amount FROM ledger
), hits AS (
    SELECT d.txn_id, d.loaded_at, arg_min(r.category, r.priority) AS category
    FROM d JOIN category_rules r
      ON contains(lower(d.description), lower(r.keyword))
     AND (r.min_amount IS NULL OR d.amount >= r.min_amount)
     AND (r.max_amount IS NULL OR d.amount <= r.max_amount)
    GROUP BY d.txn_id, d.loaded_at
)
SELECT d.txn_id, d.loaded_at, d.account_id, coalesce(h.category, 'Others') AS predicted_category
FROM d LEFT JOIN hits h USING (txn_id, loaded_at)
