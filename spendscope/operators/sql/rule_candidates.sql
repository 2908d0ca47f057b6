WITH current AS (
    SELECT DISTINCT ON (txn_id) * FROM ledger ORDER BY txn_id, loaded_at DESC
), taken AS (
    SELECT txn_id, account_id, category, lower(description) AS text FROM current c
    WHERE category IN ('Housing', 'Food & Dining', 'Transportation', 'Entertainment', 'Healthcare', 'Utilities', 'Shopping', 'Education', 'Savings', 'Others')
      AND description IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM category_rules r WHERE contains(lower(c.description), lower(r.keyword))
                      AND (r.min_amount IS NULL OR c.amount >= r.min_amount) AND (r.max_amount IS NULL OR c.amount <= r.max_amount))
), texts AS (
    SELECT DISTINCT text FROM taken
), words AS (
    SELECT DISTINCT unnest(regexp_extract_all(text, '\p{L}+')) AS word FROM texts
), covered AS (
    SELECT word, text FROM words JOIN texts ON contains(text, word)
), counts AS (
    SELECT word, category, count(*) AS n FROM covered JOIN taken USING (text) GROUP BY 1, 2
), best AS (
    SELECT DISTINCT ON (word) word, category, n AS n_agree FROM counts ORDER BY word, n DESC, category
)
SELECT word, best.category, count(*) AS n_transactions, any_value(n_agree) AS n_agree, count(DISTINCT account_id) AS n_accounts
FROM covered JOIN taken USING (text) JOIN best USING (word) GROUP BY 1, 2
