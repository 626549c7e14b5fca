-- Credit exposure per client on 2021-06-30.
WITH d AS (SELECT * FROM deal_info WHERE effective_from_date <= DATE '2021-06-30' AND DATE '2021-06-30' <= effective_to_date
  QUALIFY row_number() OVER (PARTITION BY deal_rk ORDER BY effective_from_date DESC, deal_sum DESC NULLS LAST, client_rk NULLS LAST) = 1),
h AS (SELECT DISTINCT deal_rk FROM loan_holiday WHERE loan_holiday_start_date <= DATE '2021-06-30'
  AND DATE '2021-06-30' <= COALESCE(loan_holiday_fact_finish_date, loan_holiday_finish_date)),
s AS (SELECT client_rk, COUNT(*) AS deals, CAST(SUM(COALESCE(deal_sum, 0)) AS DECIMAL(38,8)) AS total_sum,
  CAST(SUM(CASE WHEN deal_rk IN (SELECT deal_rk FROM h) THEN COALESCE(deal_sum, 0) ELSE 0 END) AS DECIMAL(38,8)) AS holiday_sum
  FROM d GROUP BY client_rk),
k AS (SELECT * FROM (SELECT *, row_number() OVER () AS rn FROM client)
  QUALIFY row_number() OVER (PARTITION BY client_rk, effective_from_date ORDER BY rn) = 1),
v AS (SELECT * FROM k WHERE effective_from_date <= DATE '2021-06-30' AND DATE '2021-06-30' <= effective_to_date
  QUALIFY row_number() OVER (PARTITION BY client_rk ORDER BY effective_from_date DESC) = 1)
SELECT s.client_rk, v.client_name, v.client_type_cd, s.deals, s.total_sum, s.holiday_sum,
  CAST(s.total_sum AS DOUBLE) / NULLIF((SELECT CAST(SUM(total_sum) AS DOUBLE) FROM s), 0) AS portfolio_share
FROM s LEFT JOIN v ON v.client_rk = s.client_rk
