WITH s AS (
    SELECT account_id, category, CAST(date_trunc('month', date) AS DATE) AS month,
           CAST(coalesce(sum(amount), 0) * 100 AS HUGEINT) AS c
    FROM ledger WHERE date IS NOT NULL GROUP BY 1, 2, 3
), months AS (
    SELECT account_id, month, CAST(row_number() OVER (PARTITION BY account_id ORDER BY month) - 1 AS HUGEINT) AS x
    FROM (SELECT DISTINCT account_id, month FROM s)
), categories AS (
    SELECT DISTINCT account_id, category FROM s
), filled AS ( -- every category in every month of its account
    SELECT account_id, g.category, m.x, coalesce(s.c, 0) AS c
    FROM categories g JOIN months m USING (account_id)
    LEFT JOIN s ON s.account_id = g.account_id AND s.month = m.month AND s.category IS NOT DISTINCT FROM g.category
), lines AS (
    SELECT account_id, category, CAST(count(*) * sum(x * c) - sum(x) * sum(c) AS DOUBLE) / CAST(count(*) * sum(x * x) - sum(x) * sum(x) AS DOUBLE) / 100 AS slope
    FROM filled GROUP BY 1, 2 HAVING count(*) >= 2
), whole AS (
    SELECT account_id, regr_slope(total, x) AS account_slope
    FROM (SELECT account_id, CAST(x AS DOUBLE) AS x, CAST(sum(c) AS DOUBLE) / 100 AS total FROM filled GROUP BY 1, 2) GROUP BY 1
)
SELECT account_id, category, slope, account_slope FROM lines JOIN whole USING (account_id)
