-- Deals in force on 2021-12-31 per department and deal type.
WITH d AS (SELECT DISTINCT * FROM deal_info WHERE effective_from_date <= DATE '2021-12-31' AND DATE '2021-12-31' <= effective_to_date)
SELECT department_rk, UPPER(TRIM(deal_type_cd)) AS deal_type, COUNT(DISTINCT deal_rk) AS deals,
  CAST(COALESCE(SUM(deal_sum), 0) AS DECIMAL(38,8)) AS total_sum FROM d GROUP BY 1, 2
