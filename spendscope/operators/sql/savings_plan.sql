-- All amounts are whole numbers of 1/30000 cent, summed over the account's months.
WITH lines(category, base, funds) AS (
    VALUES ('Housing', 2500, false), ('Food & Dining', 1200, true), ('Transportation', 1000, false),
           ('Utilities', 500, false), ('Healthcare', 500, false), ('Entertainment', 800, true),
           ('Shopping', 1000, true), ('Education', 500, false), ('Savings', 2000, false)
), p AS (
    SELECT account_id, CAST(monthly_income * 100 AS HUGEINT) AS income, lower(coalesce(financial_goals, '')) AS goals,
           500 * CAST(contains(goals, 'emergency fund') AS INT) + 500 * CAST(contains(goals, 'retirement') AS INT) + 300 * CAST(contains(goals, 'invest') AS INT) AS b
    FROM profiles WHERE monthly_income IS NOT NULL
), months AS (
    SELECT account_id, count(DISTINCT date_trunc('month', date)) AS n,
           CAST(coalesce(sum(amount) FILTER (WHERE date IS NOT NULL), 0) * 100 AS HUGEINT) AS spent
    FROM ledger GROUP BY 1 HAVING n >= 1
), budget AS (
    SELECT account_id, category, n, income, spent,
           n * income * CASE WHEN category = 'Savings' THEN 3 * least(base + b, 4000)
                             WHEN funds AND b > 0 THEN greatest(3 * base - b, 600) ELSE 3 * base END AS line
    FROM p JOIN months USING (account_id) CROSS JOIN lines
), accounts AS (
    SELECT account_id, n, income, spent, 30000 * (n * income - spent) AS saved, line - saved AS gap
    FROM budget WHERE category = 'Savings' AND line > 30000 * (n * income - spent)
), excess AS (
    SELECT account_id, category, sum(actual) AS actual, sum(actual - line) AS over FROM (
        SELECT account_id, category, CAST(coalesce(sum(amount), 0) * 100 AS HUGEINT) * 30000 AS actual, 0 AS line
        FROM ledger WHERE category IS NOT NULL GROUP BY 1, 2
        UNION ALL SELECT account_id, category, 0, line FROM budget
    ) GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER w AS step, sum(over) OVER w - over AS before
    FROM excess JOIN accounts USING (account_id)
    WHERE over > 300 * n * greatest(income, 100000) AND category <> 'Savings'
    WINDOW w AS (PARTITION BY account_id ORDER BY over DESC, category)
), cuts AS (
    SELECT *, least(over, gap - before) AS cut, 3000000.0::DOUBLE * n AS unit FROM ranked WHERE before < gap
)
SELECT account_id, CAST(step AS INTEGER) AS step, category, cut / unit AS cut, (actual - cut) / unit AS monthly_limit,
       (saved + before + cut) / unit AS savings_after, (gap - before - cut) / unit AS gap_left,
       CASE WHEN saved + before + cut > 0 THEN 6 * 30000 * spent / unit / ((saved + before + cut) / unit) END AS months_to_fund
FROM cuts
