-- Latest counted rate version per currency.
WITH r0 AS (SELECT *, row_number() OVER () AS rn FROM md_exchange_rate_d),
r AS (SELECT * FROM r0 QUALIFY row_number() OVER (PARTITION BY data_actual_date, currency_rk ORDER BY rn) = 1)
SELECT currency_rk, arg_max_null(data_actual_date, data_actual_date) AS data_actual_date,
  arg_max_null(data_actual_end_date, data_actual_date) AS data_actual_end_date, arg_max_null(reduced_cource, data_actual_date) AS reduced_cource
FROM r GROUP BY currency_rk
