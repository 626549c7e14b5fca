-- Product table after the reload: text dates parsed, repeated rows dropped.
WITH pr AS (SELECT DISTINCT product_rk, product_name,
   COALESCE(TRY_STRPTIME(TRIM(effective_from_date), '%Y-%m-%d'), TRY_STRPTIME(TRIM(effective_from_date), '%d.%m.%Y'))::DATE AS effective_from_date,
   COALESCE(TRY_STRPTIME(TRIM(effective_to_date), '%Y-%m-%d'), TRY_STRPTIME(TRIM(effective_to_date), '%d.%m.%Y'))::DATE AS effective_to_date
 FROM product)
SELECT * FROM pr
