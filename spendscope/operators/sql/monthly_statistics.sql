WITH s AS (
    SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS total
    FROM ledger WHERE date IS NOT NULL GROUP BY 1, 2
), m AS (
    SELECT account_id, count(*) AS n, sum(CAST(total * 100 AS HUGEINT)) AS sc,
           sum(CAST(total * 100 AS HUGEINT) * CAST(total * 100 AS HUGEINT)) AS scc,
           max(total) AS max_total, min(total) AS min_total
    FROM s GROUP BY account_id
)
SELECT m.account_id, CAST(m.sc AS DOUBLE) / m.n / 100 AS avg_historical,
       sqrt(CAST(m.n * m.scc - m.sc * m.sc AS DOUBLE)) / m.n / 100 AS std_dev,
       m.max_total, (SELECT min(month) FROM s WHERE s.account_id = m.account_id AND s.total = m.max_total) AS max_month,
       m.min_total, (SELECT min(month) FROM s WHERE s.account_id = m.account_id AND s.total = m.min_total) AS min_month
FROM m
