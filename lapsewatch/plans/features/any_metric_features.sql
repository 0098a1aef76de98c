-- uses: roster, complete_logs, dated_payments
WITH measured AS (
    SELECT 'usage' AS source, msno, log_date AS day, metric, value::DOUBLE AS value
    FROM (UNPIVOT complete_logs ON COLUMNS(* EXCLUDE (msno, log_date)) INTO NAME metric VALUE value)
    UNION ALL
    SELECT 'billing', msno, transaction_date, metric, value
    FROM (UNPIVOT (SELECT * FROM dated_payments
                   WHERE payment_plan_days IS NOT NULL AND plan_list_price IS NOT NULL
                     AND actual_amount_paid IS NOT NULL)
          ON payment_plan_days, plan_list_price, actual_amount_paid INTO NAME metric VALUE value)
), periods(period, far, near) AS (
    VALUES ('last_1_week', 7, 0), ('last_2_week', 14, 7),
           ('last_1_month', 30, 0), ('last_2_month', 60, 30),
           ('last_1_year', 640, 305), ('last_2_year', 1005, 670)
)
SELECT source, population, msno, period, metric, count(*) AS log_rows, avg(value) AS mean_value,
       max(value) AS max_value, min(value) AS min_value, median(value) AS median_value
FROM measured JOIN roster USING (msno) JOIN periods ON cutoff - day BETWEEN near AND far
GROUP BY ALL
