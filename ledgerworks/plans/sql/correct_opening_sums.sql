-- Balance rows whose opening sum is the previous row's closing sum wherever the two differ.
SELECT account_rk, effective_date, CASE WHEN before <> account_in_sum THEN before ELSE account_in_sum END AS account_in_sum, account_out_sum
FROM (SELECT *, LAG(account_out_sum) OVER (PARTITION BY account_rk ORDER BY effective_date) AS before FROM account_balance)
