WITH current AS (
    SELECT DISTINCT ON (txn_id) * FROM ledger ORDER BY txn_id, loaded_at DESC
), usable AS (
    SELECT *, regexp_replace(regexp_replace(replace(lower(category), '&amp;', '&'), '\band\b', '&', 'g'), '[\s\p{Z}\x{85}\x0B]+', '', 'g') AS label
    FROM current WHERE date IS NOT NULL AND amount IS NOT NULL AND date <= CAST(loaded_at AS DATE)
), standard(label, name) AS (
    VALUES ('housing', 'Housing'), ('food&dining', 'Food & Dining'), ('transportation', 'Transportation'),
           ('entertainment', 'Entertainment'), ('healthcare', 'Healthcare'), ('utilities', 'Utilities'),
           ('shopping', 'Shopping'), ('education', 'Education'), ('savings', 'Savings'), ('others', 'Others')
), hits AS (
    SELECT u.txn_id, arg_min(r.category, r.priority) AS category
    FROM usable u JOIN category_rules r
      ON contains(lower(u.description), lower(r.keyword))
     AND (r.min_amount IS NULL OR u.amount >= r.min_amount) AND (r.max_amount IS NULL OR u.amount <= r.max_amount)
    GROUP BY 1
)
SELECT u.txn_id, u.account_id, u.date, u.amount, coalesce(s.name, h.category, 'Others') AS category,
       u.category AS given_category, u.description, u.loaded_at
FROM usable u LEFT JOIN standard s USING (label) LEFT JOIN hits h USING (txn_id)
