WITH s AS (
    SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS total
    FROM ledger WHERE date IS NOT NULL GROUP BY 1, 2
), x AS (
    SELECT *, CAST(total * 100 AS HUGEINT) AS c,
           CAST(row_number() OVER (PARTITION BY account_id ORDER BY month) - 1 AS HUGEINT) AS x
    FROM s
), m AS (
    SELECT account_id, count(*) AS n, sum(x) AS sx, sum(x * x) AS sxx, sum(c) AS sc, sum(c * c) AS scc,
           sum(x * c) AS sxc, max(month) AS last_month, arg_max(total, month) AS last_total
    FROM x GROUP BY account_id
), f AS (
    SELECT *,
           CAST(sc AS DOUBLE) / n / 100 AS mean,
           CAST(n * sxc - sx * sc AS DOUBLE) / CAST(n * sxx - sx * sx AS DOUBLE) / 100 AS slope,
           CAST((n * scc - sc * sc) * (n * sxx - sx * sx) - (n * sxc - sx * sc) * (n * sxc - sx * sc) AS DOUBLE) AS rnum,
           CAST(n * sxx - sx * sx AS DOUBLE) AS dx
    FROM m WHERE n >= 2
), fit AS (
    SELECT *, mean - slope * (n - 1.0) / 2.0 AS intercept, sqrt(rnum / dx) / n / 100 AS sigma FROM f
), h(horizon) AS (VALUES (0), (1), (2), (3)), v AS (
    SELECT account_id, last_month, sigma, horizon,
           CASE WHEN horizon = 0 THEN CAST(last_total AS DOUBLE)
                ELSE greatest(slope * (n - 1 + horizon) + intercept, 0.0) END AS value
    FROM fit CROSS JOIN h
), w AS (
    SELECT *, max(value) OVER (PARTITION BY account_id) AS largest,
           CASE WHEN sigma > 0 THEN sigma * 1.5 ELSE max(value) OVER (PARTITION BY account_id) * 0.1 END AS half
    FROM v
)
SELECT account_id, CAST(horizon AS INTEGER) AS horizon, CAST(last_month + to_months(horizon) AS DATE) AS month,
       value, greatest(value - half, 0.0) AS lower, value + half AS upper,
       CASE WHEN sigma > 0 THEN 'sigma' ELSE 'fallback' END AS band_kind
FROM w
