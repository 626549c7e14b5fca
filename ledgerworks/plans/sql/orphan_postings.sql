-- Posting legs whose account has no version valid on the posting date.
WITH p AS (SELECT DISTINCT * FROM ft_posting_f),
legs AS (SELECT oper_date, 'credit' AS side, credit_account_rk AS account_rk, credit_amount AS amount FROM p
         UNION ALL SELECT oper_date, 'debit', debet_account_rk, debet_amount FROM p)
SELECT oper_date, side, account_rk, amount,
  EXISTS (SELECT 1 FROM md_account_d a WHERE a.account_rk = legs.account_rk) AS known
FROM legs WHERE NOT EXISTS (SELECT 1 FROM md_account_d a WHERE a.account_rk = legs.account_rk
  AND a.data_actual_date <= legs.oper_date AND legs.oper_date <= a.data_actual_end_date)
