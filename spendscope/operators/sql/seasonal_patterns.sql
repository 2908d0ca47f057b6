WITH s AS (
    SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month, CAST(coalesce(sum(amount), 0) * 100 AS HUGEINT) AS c
    FROM ledger WHERE date IS NOT NULL GROUP BY 1, 2
), x AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY account_id ORDER BY month) - 1 AS HUGEINT) AS x FROM s
), m AS (
    SELECT account_id, CAST(count(*) AS HUGEINT) AS n, sum(x) AS sx, sum(c) AS sc, count(*) * sum(x * x) - sum(x) * sum(x) AS dx,
           count(*) * sum(x * c) - sum(x) * sum(c) AS cov
    FROM x GROUP BY 1 HAVING count(*) >= 2
), deviations AS ( -- in cents, times n * dx
    SELECT account_id, month, n * dx AS unit, n * dx * c - dx * sc - cov * (n * x - sx) AS deviation FROM x JOIN m USING (account_id)
)
SELECT account_id, CAST(month(month) AS INTEGER) AS month_of_year, count(*) AS n_years,
       avg(CAST(deviation AS DOUBLE) / CAST(unit AS DOUBLE) / 100) AS mean_deviation,
       CASE WHEN min(deviation - unit) >= 0 THEN 'peak' WHEN max(deviation + unit) <= 0 THEN 'dip' ELSE 'none' END AS pattern
FROM deviations GROUP BY 1, 2 HAVING count(*) >= 2
