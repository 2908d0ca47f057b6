SELECT p.account_id,
       coalesce(p.monthly_income BETWEEN 500 AND 50000, false) AS income_in_range,
       coalesce(p.risk_tolerance IN ('conservative', 'moderate', 'aggressive'), false) AS risk_recognized,
       CASE WHEN p.risk_tolerance IN ('conservative', 'moderate', 'aggressive') THEN p.risk_tolerance
            ELSE 'moderate' END AS resolved_risk,
       coalesce(regexp_matches(p.financial_goals, '[^\s]'), false) AS goals_present,
       p.account_id IN (SELECT account_id FROM ledger) AS has_ledger
FROM profiles p
