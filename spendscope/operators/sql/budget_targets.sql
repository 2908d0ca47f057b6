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
SELECT account_id, monthly_income,
       CAST(monthly_income * 0.50 AS DOUBLE) AS needs_budget,
       CAST(monthly_income * 0.30 AS DOUBLE) AS wants_budget,
       recommended AS savings_budget
FROM alloc WHERE category = 'Savings'
