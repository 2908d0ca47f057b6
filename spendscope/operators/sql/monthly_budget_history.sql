WITH cur AS (
    SELECT DISTINCT ON (txn_id) * FROM ledger ORDER BY txn_id, loaded_at DESC
), lines(category, base, funds) AS (
    VALUES ('Housing', 0.25, false), ('Food & Dining', 0.12, true), ('Transportation', 0.10, false),
           ('Utilities', 0.05, false), ('Healthcare', 0.05, false), ('Entertainment', 0.08, true),
           ('Shopping', 0.10, true), ('Education', 0.05, false), ('Savings', 0.20, false)
), p AS (
    SELECT account_id, monthly_income,
           CAST((CASE WHEN contains(lower(coalesce(financial_goals, '')), 'emergency fund') THEN 0.05 ELSE 0 END
               + CASE WHEN contains(lower(coalesce(financial_goals, '')), 'retirement') THEN 0.05 ELSE 0 END
               + CASE WHEN contains(lower(coalesce(financial_goals, '')), 'invest') THEN 0.03 ELSE 0 END) AS DECIMAL(5,4)) AS b
    FROM profiles WHERE monthly_income IS NOT NULL
), alloc AS (
    SELECT p.account_id, l.category,
           CAST(p.monthly_income AS DOUBLE) *
           CASE WHEN p.b <= 0 THEN CAST(l.base AS DOUBLE)
                WHEN l.category = 'Savings' THEN CAST(least(l.base + p.b, 0.40) AS DOUBLE)
                WHEN l.funds THEN greatest(CAST(l.base AS DOUBLE) - CAST(p.b AS DOUBLE) / 3, 0.02)
                ELSE CAST(l.base AS DOUBLE) END AS recommended
    FROM p CROSS JOIN lines l
), spend AS (
    SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month, category,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS month_total
    FROM cur
    WHERE date IS NOT NULL AND category IN (SELECT category FROM lines)
    GROUP BY 1, 2, 3
)
SELECT s.account_id, s.month, s.category, s.month_total, a.recommended,
       CAST(s.month_total AS DOUBLE) > a.recommended AS over_budget
FROM spend s JOIN alloc a USING (account_id, category)
