-- Loan-holiday mart over stored deals, holidays and reloaded products.
WITH pr AS (SELECT DISTINCT product_rk, product_name,
   COALESCE(TRY_STRPTIME(TRIM(effective_from_date), '%Y-%m-%d'), TRY_STRPTIME(TRIM(effective_from_date), '%d.%m.%Y'))::DATE AS effective_from_date,
   COALESCE(TRY_STRPTIME(TRIM(effective_to_date), '%Y-%m-%d'), TRY_STRPTIME(TRIM(effective_to_date), '%d.%m.%Y'))::DATE AS effective_to_date
 FROM product),
mart AS (
  SELECT d.deal_rk, h.effective_from_date, h.effective_to_date, d.agreement_rk, d.client_rk, d.department_rk, d.product_rk,
    pr.product_name, d.deal_type_cd, d.deal_start_date, d.deal_name, d.deal_num AS deal_number, d.deal_sum,
    h.loan_holiday_type_cd, h.loan_holiday_start_date, h.loan_holiday_finish_date, h.loan_holiday_fact_finish_date,
    h.loan_holiday_finish_flg, h.loan_holiday_last_possible_date
  FROM deal_info d
  LEFT JOIN loan_holiday h ON d.deal_rk = h.deal_rk AND d.effective_from_date = h.effective_from_date
  LEFT JOIN pr ON pr.product_rk = d.product_rk AND pr.effective_from_date = d.effective_from_date)
SELECT * FROM mart
