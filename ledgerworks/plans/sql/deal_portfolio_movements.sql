-- How each department's portfolio changed between 2020-12-31 and 2021-12-31.
WITH a AS (SELECT deal_rk, department_rk AS dep, COALESCE(deal_sum, 0) AS amount FROM deal_info
  WHERE effective_from_date <= DATE '2020-12-31' AND DATE '2020-12-31' <= effective_to_date
  QUALIFY row_number() OVER (PARTITION BY deal_rk ORDER BY effective_from_date DESC, deal_sum DESC NULLS LAST, department_rk NULLS LAST) = 1),
b AS (SELECT deal_rk, department_rk AS dep, COALESCE(deal_sum, 0) AS amount FROM deal_info
  WHERE effective_from_date <= DATE '2021-12-31' AND DATE '2021-12-31' <= effective_to_date
  QUALIFY row_number() OVER (PARTITION BY deal_rk ORDER BY effective_from_date DESC, deal_sum DESC NULLS LAST, department_rk NULLS LAST) = 1),
moves AS (
  SELECT a.dep, a.amount AS opening, 0 AS created, CASE WHEN b.deal_rk IS NULL THEN a.amount ELSE 0 END AS ended, 0 AS moved_in,
    CASE WHEN b.deal_rk IS NOT NULL AND a.dep IS DISTINCT FROM b.dep THEN a.amount ELSE 0 END AS moved_out,
    CASE WHEN b.deal_rk IS NOT NULL AND a.dep IS NOT DISTINCT FROM b.dep THEN b.amount - a.amount ELSE 0 END AS changed, 0 AS closing
  FROM a LEFT JOIN b USING (deal_rk)
  UNION ALL
  SELECT b.dep, 0, CASE WHEN a.deal_rk IS NULL THEN b.amount ELSE 0 END, 0,
    CASE WHEN a.deal_rk IS NOT NULL AND a.dep IS DISTINCT FROM b.dep THEN b.amount ELSE 0 END, 0, 0, b.amount
  FROM b LEFT JOIN a USING (deal_rk))
SELECT dep AS department_rk, CAST(SUM(opening) AS DECIMAL(38,8)) AS opening_sum, CAST(SUM(created) AS DECIMAL(38,8)) AS new_sum,
  CAST(SUM(ended) AS DECIMAL(38,8)) AS ended_sum, CAST(SUM(moved_in) AS DECIMAL(38,8)) AS moved_in_sum,
  CAST(SUM(moved_out) AS DECIMAL(38,8)) AS moved_out_sum, CAST(SUM(changed) AS DECIMAL(38,8)) AS changed_sum,
  CAST(SUM(closing) AS DECIMAL(38,8)) AS closing_sum
FROM moves GROUP BY dep
