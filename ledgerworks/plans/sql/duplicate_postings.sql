-- Posting rows stored more than once.
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, COUNT(*) AS copies
FROM ft_posting_f GROUP BY ALL HAVING COUNT(*) > 1
