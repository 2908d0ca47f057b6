WITH cat AS (
    SELECT account_id, category, coalesce(sum(amount), 0) AS total
    FROM ledger GROUP BY account_id, category
), acct AS (
    SELECT account_id, sum(total) AS account_total FROM cat GROUP BY account_id
)
SELECT c.account_id,
       c.category,
       CAST(c.total AS DECIMAL(38,2)) AS total,
       CASE WHEN a.account_total = 0 THEN NULL
            ELSE round_even(CAST(c.total * 100 AS DOUBLE) / CAST(a.account_total AS DOUBLE), 2) END AS pct
FROM cat c JOIN acct a USING (account_id)
WHERE c.category IS NOT NULL
