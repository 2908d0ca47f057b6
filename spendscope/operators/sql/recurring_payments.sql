WITH current AS (
    SELECT DISTINCT ON (txn_id) * FROM ledger ORDER BY txn_id, loaded_at DESC
), usable AS (
    SELECT * FROM current WHERE date IS NOT NULL AND amount IS NOT NULL AND date <= CAST(loaded_at AS DATE)
), payments AS (
    SELECT account_id, regexp_replace(lower(description), '[^\p{L}]', '', 'g') AS merchant, date, sum(amount) AS amount
    FROM usable WHERE amount > 0 AND regexp_matches(description, '\p{L}') GROUP BY 1, 2, 3
), gaps AS (
    SELECT *, date - lag(date) OVER w AS gap FROM payments WINDOW w AS (PARTITION BY account_id, merchant ORDER BY date)
), numbered AS (
    SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap NOT BETWEEN 25 AND 35)
              OVER (PARTITION BY account_id, merchant ORDER BY date) AS series
    FROM gaps
)
SELECT account_id, merchant, min(date) AS first_date, max(date) AS last_date, count(*) AS n_payments,
       CAST(sum(amount) AS DECIMAL(38,2)) AS total, CAST(arg_max(amount, date) AS DECIMAL(38,2)) AS last_amount,
       max(date) >= any_value(latest) - 35 AS is_active
FROM numbered JOIN (SELECT account_id, max(date) AS latest FROM usable GROUP BY 1) USING (account_id)
GROUP BY account_id, merchant, series HAVING count(*) >= 3
