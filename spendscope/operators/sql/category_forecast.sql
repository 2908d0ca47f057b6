WITH last AS (
    SELECT account_id, max(CAST(date_trunc('month', date) AS DATE)) AS last_month
    FROM ledger WHERE date IS NOT NULL GROUP BY account_id
), s AS (
    SELECT account_id, category, CAST(date_trunc('month', date) AS DATE) AS month,
           CAST(coalesce(sum(amount), 0) * 100 AS HUGEINT) AS c
    FROM ledger WHERE date IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2, 3
), x AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY account_id, category ORDER BY month) - 1 AS HUGEINT) AS x FROM s
), m AS (
    SELECT account_id, category, count(*) AS n, sum(x) AS sx, sum(x * x) AS sxx, sum(c) AS sc, sum(x * c) AS sxc
    FROM x GROUP BY 1, 2 HAVING count(*) >= 2
), f AS (
    SELECT *, CAST(n * sxc - sx * sc AS DOUBLE) / CAST(n * sxx - sx * sx AS DOUBLE) / 100 AS slope FROM m
), fit AS (
    SELECT *, CAST(sc AS DOUBLE) / n / 100 - slope * (n - 1.0) / 2.0 AS intercept FROM f
), h(horizon) AS (VALUES (1), (2), (3))
SELECT fit.account_id, fit.category, CAST(horizon AS INTEGER) AS horizon,
       CAST(last.last_month + to_months(horizon) AS DATE) AS month,
       greatest(slope * (n - 1 + horizon) + intercept, 0.0) AS predicted
FROM fit JOIN last USING (account_id) CROSS JOIN h
