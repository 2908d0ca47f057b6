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
), ov AS (
    SELECT account_id,
           count(DISTINCT date_trunc('month', date)) AS n_months,
           CAST(sum(amount) FILTER (WHERE date IS NOT NULL) AS DOUBLE) AS dated_total
    FROM ledger GROUP BY account_id
), elig AS (
    SELECT o.account_id, p.monthly_income,
           coalesce(o.dated_total, 0) / o.n_months AS avg_monthly
    FROM ov o JOIN profiles p USING (account_id)
    WHERE o.n_months >= 1 AND p.monthly_income IS NOT NULL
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
)
SELECT account_id, category, monthly_actual, recommended, monthly_actual - recommended AS delta FROM variance
