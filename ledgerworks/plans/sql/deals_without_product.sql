-- Deal versions with no product version starting on their date.
WITH pr AS (SELECT DISTINCT product_rk, product_name,
   COALESCE(TRY_STRPTIME(TRIM(effective_from_date), '%Y-%m-%d'), TRY_STRPTIME(TRIM(effective_from_date), '%d.%m.%Y'))::DATE AS effective_from_date,
   COALESCE(TRY_STRPTIME(TRIM(effective_to_date), '%Y-%m-%d'), TRY_STRPTIME(TRIM(effective_to_date), '%d.%m.%Y'))::DATE AS effective_to_date
 FROM product)
SELECT DISTINCT d.deal_rk, d.effective_from_date, d.product_rk,
  CASE WHEN EXISTS (SELECT 1 FROM pr WHERE pr.product_rk = d.product_rk) THEN 'no_version_start' ELSE 'unknown_product' END AS reason
FROM deal_info d WHERE NOT EXISTS (SELECT 1 FROM pr WHERE pr.product_rk = d.product_rk AND pr.effective_from_date = d.effective_from_date)
