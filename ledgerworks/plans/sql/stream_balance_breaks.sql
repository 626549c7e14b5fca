-- Balance rows whose opening sum differs from the previous row's closing sum.
WITH x AS (SELECT *, LAG(account_out_sum) OVER (PARTITION BY account_rk ORDER BY effective_date) AS p FROM account_balance)
SELECT account_rk, effective_date, account_in_sum, p AS expected_in_sum FROM x WHERE p <> account_in_sum
