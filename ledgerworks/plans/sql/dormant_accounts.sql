-- Accounts open on 2018-03-31 without any posting leg in 2018Q1.
WITH v AS (SELECT account_rk, arg_max_null(account_number, data_actual_date) AS account_number FROM md_account_d
           WHERE data_actual_date <= DATE '2018-03-31' AND DATE '2018-03-31' <= data_actual_end_date GROUP BY account_rk),
legs AS (SELECT oper_date, credit_account_rk AS account_rk FROM ft_posting_f UNION ALL
         SELECT oper_date, debet_account_rk FROM ft_posting_f)
SELECT v.account_rk, v.account_number,
  (SELECT MAX(oper_date) FROM legs WHERE legs.account_rk = v.account_rk AND oper_date < DATE '2018-01-01') AS last_posting_date
FROM v WHERE NOT EXISTS (SELECT 1 FROM legs WHERE legs.account_rk = v.account_rk
  AND oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31')
