WITH by_category AS (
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
), overall AS (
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
    ), h(horizon) AS (VALUES (1), (2), (3))
    SELECT account_id, CAST(horizon AS INTEGER) AS horizon,
           CAST(last_month + to_months(horizon) AS DATE) AS month,
           greatest(slope * (n - 1 + horizon) + intercept, 0.0) AS predicted,
           greatest(slope * (n - 1 + horizon) + intercept, 0.0) - mean AS delta_vs_avg
    FROM fit CROSS JOIN h
), allocations AS (
    WITH lines(category, base, funds) AS (
        VALUES ('Housing', 0.25, false), ('Food & Dining', 0.12, true), ('Transportation', 0.10, false),
               ('Utilities', 0.05, false), ('Healthcare', 0.05, false), ('Entertainment', 0.08, true),
               ('Shopping', 0.10, true), ('Education', 0.05, false), ('Savings', 0.20, false)
    ), p AS (
        SELECT account_id, monthly_income, CAST((CASE WHEN contains(lower(coalesce(financial_goals, '')), 'emergency fund') THEN 0.05 ELSE 0 END + CASE WHEN contains(lower(coalesce(financial_goals, '')), 'retirement') THEN 0.05 ELSE 0 END + CASE WHEN contains(lower(coalesce(financial_goals, '')), 'invest') THEN 0.03 ELSE 0 END) AS DECIMAL(5,4)) AS b FROM profiles WHERE monthly_income IS NOT NULL
    ), alloc AS (
        SELECT account_id, monthly_income, category, share, CAST(monthly_income AS DOUBLE) * share AS recommended
        FROM (
            SELECT p.account_id, p.monthly_income, l.category,
                   CASE WHEN p.b <= 0 THEN CAST(l.base AS DOUBLE)
                        WHEN l.category = 'Savings' THEN CAST(least(l.base + p.b, 0.40) AS DOUBLE)
                        WHEN l.funds THEN greatest(CAST(l.base AS DOUBLE) - CAST(p.b AS DOUBLE) / 3, 0.02)
                        ELSE CAST(l.base AS DOUBLE) END AS share
            FROM p CROSS JOIN lines l
        )
    )
    SELECT account_id, category, share, recommended FROM alloc
), income AS (
    SELECT account_id, monthly_income, greatest(CAST(monthly_income AS DOUBLE) * 0.01, 10.0) AS threshold
    FROM profiles WHERE monthly_income IS NOT NULL
), held AS (
    SELECT account_id, category, horizon, month, predicted, coalesce(recommended, 0.0) AS recommended
    FROM by_category LEFT JOIN allocations USING (account_id, category)
    UNION ALL
    SELECT account_id, NULL, horizon, month, predicted, CAST(monthly_income AS DOUBLE) FROM overall JOIN income USING (account_id)
)
SELECT account_id, category, horizon, month, predicted, recommended, predicted - recommended AS excess, threshold
FROM held JOIN income USING (account_id) WHERE predicted - recommended > threshold
