-- Control totals of the posting extract per operation day.
WITH d AS (SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, COUNT(*) AS n
           FROM ft_posting_f GROUP BY ALL)
SELECT oper_date, SUM(n) AS stored_rows, COUNT(*) AS distinct_rows,
  CAST(COALESCE(SUM(credit_amount), 0) AS DECIMAL(38,8)) AS credit_sum,
  CAST(COALESCE(SUM(debet_amount), 0) AS DECIMAL(38,8)) AS debet_sum,
  COUNT(*) FILTER (WHERE credit_amount IS NULL OR debet_amount IS NULL) AS null_amounts
FROM d GROUP BY oper_date
