SELECT payment_plan_days AS value, count(*) AS row_count FROM payments GROUP BY value
