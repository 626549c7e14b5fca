-- Holiday rows whose deal has no version starting on their date.
WITH h AS (SELECT DISTINCT * FROM loan_holiday)
SELECT h.deal_rk, h.effective_from_date, h.loan_holiday_type_cd, h.loan_holiday_start_date,
  (SELECT MAX(d.effective_from_date) FROM deal_info d WHERE d.deal_rk = h.deal_rk AND d.effective_from_date <= h.effective_from_date) AS nearest_deal_from
FROM h WHERE NOT EXISTS (SELECT 1 FROM deal_info d WHERE d.deal_rk = h.deal_rk AND d.effective_from_date = h.effective_from_date)
