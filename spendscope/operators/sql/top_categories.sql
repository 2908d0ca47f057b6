WITH cat AS (
    SELECT account_id, category, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS total
    FROM ledger WHERE category IS NOT NULL GROUP BY 1, 2
)
SELECT account_id, CAST(rank AS INTEGER) AS rank, category, total
FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY total DESC, category) AS rank
    FROM cat
)
WHERE rank <= 3
