SELECT account_id,
       CAST((CASE WHEN contains(lower(coalesce(financial_goals, '')), 'emergency fund') THEN 0.05 ELSE 0 END + CASE WHEN contains(lower(coalesce(financial_goals, '')), 'retirement') THEN 0.05 ELSE 0 END + CASE WHEN contains(lower(coalesce(financial_goals, '')), 'invest') THEN 0.03 ELSE 0 END) AS DECIMAL(5,4)) AS boost,
       CAST(CAST((CASE WHEN contains(lower(coalesce(financial_goals, '')), 'emergency fund') THEN 0.05 ELSE 0 END + CASE WHEN contains(lower(coalesce(financial_goals, '')), 'retirement') THEN 0.05 ELSE 0 END + CASE WHEN contains(lower(coalesce(financial_goals, '')), 'invest') THEN 0.03 ELSE 0 END) AS DECIMAL(5,4)) * monthly_income AS DECIMAL(38,6)) AS boost_amount
FROM profiles
WHERE monthly_income IS NOT NULL
