WITH s AS (
    SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS total
    FROM ledger WHERE date IS NOT NULL GROUP BY 1, 2
), x AS (
    SELECT *, CAST(total * 100 AS HUGEINT) AS c,
           CAST(row_number() OVER (PARTITION BY account_id ORDER BY month) - 1 AS HUGEINT) AS x,
           count(*) OVER (PARTITION BY account_id) AS n_all
    FROM s
), p AS (
    SELECT t.account_id, t.month, t.total, t.x AS k,
           CAST(count(*) AS HUGEINT) AS n, sum(e.x) AS sx, sum(e.x * e.x) AS sxx, sum(e.c) AS sc, sum(e.x * e.c) AS sxc
    FROM x t JOIN x e ON e.account_id = t.account_id AND e.x < t.x
    WHERE t.n_all >= 3 AND t.x >= 2
    GROUP BY t.account_id, t.month, t.total, t.x
), f AS (
    SELECT *, CAST(n * sxc - sx * sc AS DOUBLE) / CAST(n * sxx - sx * sx AS DOUBLE) / 100 AS slope FROM p
), fit AS (
    SELECT *, CAST(sc AS DOUBLE) / n / 100 - slope * (n - 1.0) / 2.0 AS intercept FROM f
)
SELECT account_id, month, CAST(k AS BIGINT) AS n_fit,
       greatest(slope * CAST(k AS DOUBLE) + intercept, 0.0) AS predicted,
       total AS actual,
       greatest(slope * CAST(k AS DOUBLE) + intercept, 0.0) - CAST(total AS DOUBLE) AS error
FROM fit
