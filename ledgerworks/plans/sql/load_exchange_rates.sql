-- Exchange rates after one load: the first stored row per date and currency.
WITH r0 AS (SELECT *, row_number() OVER () AS rn FROM md_exchange_rate_d),
r AS (SELECT * FROM r0 QUALIFY row_number() OVER (PARTITION BY data_actual_date, currency_rk ORDER BY rn) = 1)
SELECT data_actual_date, data_actual_end_date, currency_rk, reduced_cource, code_iso_num FROM r
