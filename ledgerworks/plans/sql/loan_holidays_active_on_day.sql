-- Payment holidays in force on 2021-06-30.
SELECT DISTINCT deal_rk, loan_holiday_type_cd, loan_holiday_start_date,
  COALESCE(loan_holiday_fact_finish_date, loan_holiday_finish_date) AS holiday_end
FROM loan_holiday WHERE loan_holiday_start_date <= DATE '2021-06-30'
  AND DATE '2021-06-30' <= COALESCE(loan_holiday_fact_finish_date, loan_holiday_finish_date)
