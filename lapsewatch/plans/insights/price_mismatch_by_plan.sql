-- uses: dated_payments
SELECT date_trunc('month', transaction_date)::DATE AS payment_month,
       payment_method_id, payment_plan_days,
       count(*) AS payment_count,
       count(*) FILTER (actual_amount_paid = plan_list_price) AS equal_count,
       count(*) FILTER (actual_amount_paid < plan_list_price) AS under_count,
       count(*) FILTER (actual_amount_paid > plan_list_price) AS over_count,
       count(*) FILTER (actual_amount_paid IS NULL OR plan_list_price IS NULL) AS unknown_count,
       coalesce(sum(plan_list_price::BIGINT - actual_amount_paid), 0)::BIGINT AS shortfall
FROM dated_payments
GROUP BY ALL
