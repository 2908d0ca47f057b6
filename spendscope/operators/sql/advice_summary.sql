WITH lines(category, base, funds) AS (
    VALUES ('Housing', 0.25, false), ('Food & Dining', 0.12, true), ('Transportation', 0.10, false),
           ('Utilities', 0.05, false), ('Healthcare', 0.05, false), ('Entertainment', 0.08, true),
           ('Shopping', 0.10, true), ('Education', 0.05, false), ('Savings', 0.20, false)
), prof AS (
    SELECT account_id, monthly_income, risk_tolerance, financial_goals, CAST((CASE WHEN contains(lower(coalesce(financial_goals, '')), 'emergency fund') THEN 0.05 ELSE 0 END + CASE WHEN contains(lower(coalesce(financial_goals, '')), 'retirement') THEN 0.05 ELSE 0 END + CASE WHEN contains(lower(coalesce(financial_goals, '')), 'invest') THEN 0.03 ELSE 0 END) AS DECIMAL(5,4)) AS b
    FROM profiles WHERE monthly_income IS NOT NULL
), alloc AS (
    SELECT account_id, monthly_income, category, share, CAST(monthly_income AS DOUBLE) * share AS recommended
    FROM (
        SELECT p.account_id, p.monthly_income, l.category,
               CASE WHEN p.b <= 0 THEN CAST(l.base AS DOUBLE)
                    WHEN l.category = 'Savings' THEN CAST(least(l.base + p.b, 0.40) AS DOUBLE)
                    WHEN l.funds THEN greatest(CAST(l.base AS DOUBLE) - CAST(p.b AS DOUBLE) / 3, 0.02)
                    ELSE CAST(l.base AS DOUBLE) END AS share
        FROM prof p CROSS JOIN lines l
    )
), targets AS (
    SELECT account_id, monthly_income,
           CAST(monthly_income * 0.50 AS DOUBLE) AS needs_budget,
           CAST(monthly_income * 0.30 AS DOUBLE) AS wants_budget,
           recommended AS savings_budget
    FROM alloc WHERE category = 'Savings'
), mon AS (
    SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month,
           coalesce(sum(amount), 0) AS total, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date
    FROM ledger GROUP BY 1, 2
), ov AS (
    SELECT account_id, min(first_date) AS first_date, max(last_date) AS last_date,
           CAST(sum(total) AS DECIMAL(38,2)) AS total_spent, CAST(sum(n_rows) AS BIGINT) AS n_transactions,
           count(month) AS n_months,
           CASE WHEN count(month) > 0
                THEN CAST(sum(total) FILTER (WHERE month IS NOT NULL) AS DOUBLE) / count(month) END AS avg_monthly
    FROM mon GROUP BY account_id
), elig AS (
    SELECT o.account_id, p.monthly_income, o.avg_monthly
    FROM ov o JOIN prof p USING (account_id) WHERE o.n_months >= 1
), savings AS (
    SELECT account_id, monthly_income, avg_monthly,
           CAST(monthly_income AS DOUBLE) - avg_monthly AS monthly_savings,
           CASE WHEN monthly_income = 0 THEN 0.0
                ELSE (CAST(monthly_income AS DOUBLE) - avg_monthly) / CAST(monthly_income AS DOUBLE) * 100 END AS savings_rate,
           (CAST(monthly_income AS DOUBLE) - avg_monthly) * 12 AS annual_savings
    FROM elig
), cma AS (
    SELECT l.account_id, l.category, CAST(coalesce(sum(l.amount), 0) AS DOUBLE) / o.n_months AS monthly_actual
    FROM ledger l JOIN ov o USING (account_id)
    WHERE l.category IS NOT NULL AND o.n_months >= 1
    GROUP BY l.account_id, l.category, o.n_months
), variance AS (
    SELECT account_id, category,
           coalesce(max(monthly_actual), 0) AS monthly_actual,
           coalesce(max(recommended), 0) AS recommended
    FROM (
        SELECT account_id, category, monthly_actual, NULL::DOUBLE AS recommended FROM cma
        WHERE account_id IN (SELECT account_id FROM elig)
        UNION ALL
        SELECT account_id, category, NULL::DOUBLE, recommended FROM alloc
        WHERE account_id IN (SELECT account_id FROM elig)
    ) GROUP BY account_id, category
), over0 AS (
    SELECT v.account_id, v.category, v.monthly_actual, v.recommended,
           v.monthly_actual - v.recommended AS excess,
           greatest(CAST(e.monthly_income * 0.01 AS DOUBLE), 10.0) AS threshold
    FROM variance v JOIN elig e USING (account_id)
), over AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY account_id ORDER BY excess DESC, category) AS INTEGER) AS rank
    FROM over0 WHERE excess > threshold
), inv AS (
    SELECT s.account_id,
           CASE WHEN p.risk_tolerance IN ('conservative', 'moderate', 'aggressive') THEN p.risk_tolerance
                ELSE 'moderate' END AS risk,
           greatest(s.monthly_savings * 0.7, 0.0) AS investable_monthly
    FROM savings s JOIN profiles p USING (account_id)
), s AS (
    SELECT account_id, month, CAST(total AS DECIMAL(38,2)) AS total FROM mon WHERE month IS NOT NULL
), x AS (
    SELECT *, CAST(total * 100 AS HUGEINT) AS c,
           CAST(row_number() OVER (PARTITION BY account_id ORDER BY month) - 1 AS HUGEINT) AS x
    FROM s
), m AS (
    SELECT account_id, count(*) AS n, sum(x) AS sx, sum(x * x) AS sxx, sum(c) AS sc, sum(c * c) AS scc,
           sum(x * c) AS sxc, max(month) AS last_month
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
), fc AS (
    SELECT account_id, n, last_month, mean, slope, intercept, sigma,
           CASE WHEN slope > 30 THEN 'increasing' WHEN slope < -30 THEN 'decreasing' ELSE 'stable' END AS trend,
           CASE WHEN sc = 0 THEN 0.0 ELSE slope / mean * 100 END AS trend_pct,
           greatest(slope * (n - 1 + 1) + intercept, 0.0) AS p1,
           greatest(slope * (n - 1 + 2) + intercept, 0.0) AS p2,
           greatest(slope * (n - 1 + 3) + intercept, 0.0) AS p3
    FROM fit
), fences AS (
    SELECT account_id, category,
           quantile_cont(CAST(amount * 100 AS DOUBLE), 0.25) AS q1c,
           quantile_cont(CAST(amount * 100 AS DOUBLE), 0.75) AS q3c
    FROM ledger WHERE category IS NOT NULL
    GROUP BY account_id, category HAVING count(*) >= 3
), anom AS (
    SELECT l.account_id, count(*) AS n_anomalies
    FROM ledger l JOIN fences f USING (account_id, category)
    WHERE l.amount IS NOT NULL AND f.q1c IS NOT NULL
      AND CAST(l.amount * 100 AS DOUBLE) > f.q3c + 1.5 * (f.q3c - f.q1c)
    GROUP BY l.account_id
), overcount AS (
    SELECT account_id, count(*) AS n_over, sum(excess) AS total_excess FROM over GROUP BY account_id
), combined AS (
    SELECT o.account_id, o.total_spent, o.n_transactions, o.n_months, o.avg_monthly,
           p.monthly_income, p.b AS boost,
           sv.monthly_savings, sv.savings_rate, sv.annual_savings,
           CASE WHEN o.n_months >= 1 THEN o.avg_monthly * 6 END AS emergency_fund_target,
           fc.slope, fc.intercept, fc.sigma AS confidence_std, fc.trend, fc.trend_pct,
           (fc.p1 + fc.p2 + fc.p3) / 3.0 AS avg_predicted,
           (fc.p1 + fc.p2 + fc.p3) / 3.0 - fc.mean AS predicted_change,
           fc.p1 AS next_month_forecast,
           i.investable_monthly,
           coalesce(a.n_anomalies, 0) AS n_anomalies,
           CASE WHEN p.account_id IS NOT NULL THEN coalesce(oc.n_over, 0) END AS n_overspending
    FROM ov o
    LEFT JOIN prof p USING (account_id)
    LEFT JOIN savings sv USING (account_id)
    LEFT JOIN fc USING (account_id)
    LEFT JOIN inv i USING (account_id)
    LEFT JOIN anom a USING (account_id)
    LEFT JOIN overcount oc USING (account_id)
)
SELECT s.account_id, s.monthly_income, s.avg_monthly, s.monthly_savings, s.savings_rate, i.risk,
       greatest(CAST(s.monthly_income * 0.01 AS DOUBLE), 10.0) AS threshold,
       CAST(coalesce(oc.n_over, 0) AS BIGINT) AS n_overspending, coalesce(oc.total_excess, 0.0) AS total_excess,
       i.investable_monthly, s.avg_monthly * 6 AS emergency_fund_target
FROM savings s JOIN inv i USING (account_id) LEFT JOIN overcount oc USING (account_id)
