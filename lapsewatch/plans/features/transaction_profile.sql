-- uses: roster, known_payments
WITH totals AS (
    SELECT population, msno,
           count(is_cancel) AS counted,
           count(*) FILTER (is_cancel = 1) AS cancelled,
           count(*) FILTER (is_cancel = 0) AS not_cancelled,
           count(*) FILTER (is_auto_renew = 1) AS automatic,
           count(*) FILTER (is_auto_renew = 0) AS manual,
           max(payment_plan_days) AS longest,
           min(payment_plan_days) AS shortest,
           quantile_cont(payment_plan_days::DOUBLE, 0.5) AS middle,
           max(payment_method_id) AS top_method,
           max(plan_list_price) AS top_price,
           max(actual_amount_paid) AS top_paid,
           count(*) FILTER (day(membership_expire_date) = 1) AS expiry_starts,
           count(*) FILTER (day(membership_expire_date + 1) = 1) AS expiry_ends,
           count(*) FILTER (day(transaction_date) = 1) AS payment_starts,
           count(*) FILTER (day(transaction_date + 1) = 1) AS payment_ends,
           max(cutoff - transaction_date) AS tenure,
           min(cutoff - transaction_date) FILTER (is_cancel = 1) AS since_cancelled,
           min(cutoff - transaction_date) FILTER (is_cancel = 0) AS since_not_cancelled,
           min(cutoff - transaction_date) FILTER (is_auto_renew = 1) AS since_automatic,
           min(cutoff - transaction_date) FILTER (is_auto_renew = 0) AS since_manual
    FROM roster LEFT JOIN known_payments USING (population, cutoff, msno)
    GROUP BY population, msno
),
changes AS (
    SELECT population, msno, 10 * a.nth_last + b.nth_last AS pair,
           coalesce(a.payment_method_id <> b.payment_method_id, true)::INT AS method,
           coalesce(a.payment_plan_days <> b.payment_plan_days, true)::INT AS days,
           coalesce(a.plan_list_price <> b.plan_list_price, true)::INT AS price,
           coalesce(a.actual_amount_paid <> b.actual_amount_paid, true)::INT AS paid
    FROM known_payments a JOIN known_payments b USING (population, msno)
    WHERE a.nth_last <= 2 AND b.nth_last <= 3 AND a.nth_last < b.nth_last
)
SELECT population, msno,
       counted AS trans_all_time,
       cancelled AS trans_cancel_time,
       not_cancelled AS trans_no_cancel_time,
       automatic AS is_auto_renew_count,
       manual AS not_auto_renew_count,
       coalesce(longest, 0) AS trans_plan_days_max,
       coalesce(shortest, 0) AS trans_plan_days_min,
       coalesce(middle, 0) AS trans_plan_days_median,
       coalesce(top_method, 0) AS max_count_payment_method_id,
       coalesce(longest, 0) AS max_count_payment_plan_days,
       coalesce(top_price, 0) AS max_count_plan_list_price,
       coalesce(top_paid, 0) AS max_count_actual_amount_paid,
       coalesce(newest.payment_method_id, 0) AS latest_payment_method_id,
       coalesce(newest.payment_plan_days, 0) AS latest_payment_plan_days,
       coalesce(newest.plan_list_price, 0) AS latest_plan_list_price,
       coalesce(newest.actual_amount_paid, 0) AS latest_actual_amount_paid,
       coalesce(c12.method, 0) AS last_payment_method_id_12_change,
       coalesce(c13.method, 0) AS last_payment_method_id_13_change,
       coalesce(c23.method, 0) AS last_payment_method_id_23_change,
       coalesce(c12.days, 0) AS last_payment_plan_days_12_change,
       coalesce(c13.days, 0) AS last_payment_plan_days_13_change,
       coalesce(c23.days, 0) AS last_payment_plan_days_23_change,
       coalesce(c12.price, 0) AS last_plan_list_price_12_change,
       coalesce(c13.price, 0) AS last_plan_list_price_13_change,
       coalesce(c23.price, 0) AS last_plan_list_price_23_change,
       coalesce(c12.paid, 0) AS last_actual_amount_paid_12_change,
       coalesce(c13.paid, 0) AS last_actual_amount_paid_13_change,
       coalesce(c23.paid, 0) AS last_actual_amount_paid_23_change,
       greatest(0, c12.method, c13.method, c23.method) AS last_payment_method_id_123_exist_change,
       greatest(0, c12.days, c13.days, c23.days) AS last_payment_plan_days_123_exist_change,
       greatest(0, c12.price, c13.price, c23.price) AS last_plan_list_price_123_exist_change,
       greatest(0, c12.paid, c13.paid, c23.paid) AS last_actual_amount_paid_123_exist_change,
       coalesce(oldest.payment_method_id, 0) AS start_payment_method_id,
       coalesce(oldest.payment_plan_days, 0) AS start_payment_plan_days,
       coalesce(oldest.plan_list_price, 0) AS start_plan_list_price,
       coalesce(oldest.actual_amount_paid, 0) AS start_actual_amount_paid,
       expiry_starts AS exp_is_month_start,
       expiry_ends AS exp_is_month_end,
       payment_starts AS trans_is_month_start,
       payment_ends AS trans_is_month_end,
       coalesce(tenure, 0)::INT AS tran_start_to_end,
       coalesce(since_cancelled, 0)::INT AS last_cancel_to_end,
       coalesce(since_not_cancelled, 0)::INT AS last_no_cancel_to_end,
       coalesce(since_automatic, 0)::INT AS last_auto_to_end,
       coalesce(since_manual, 0)::INT AS last_no_auto_to_end,
       automatic / nullif(counted, 0) AS is_autonew_freq,
       manual / nullif(counted, 0) AS not_autonew_freq,
       cancelled / nullif(counted, 0) AS cancel_freq,
       not_cancelled / nullif(counted, 0) AS no_cancel_freq,
       expiry_starts / nullif(counted, 0) AS exp_is_month_start_freq,
       expiry_ends / nullif(counted, 0) AS exp_is_month_end_freq,
       payment_starts / nullif(counted, 0) AS trans_is_month_start_freq,
       payment_ends / nullif(counted, 0) AS trans_is_month_end_freq,
       (counted <> not_cancelled)::INT AS exist_cancel
FROM totals
LEFT JOIN (FROM known_payments WHERE nth = 1) oldest USING (population, msno)
LEFT JOIN (FROM known_payments WHERE nth_last = 1) newest USING (population, msno)
LEFT JOIN (FROM changes WHERE pair = 12) c12 USING (population, msno)
LEFT JOIN (FROM changes WHERE pair = 13) c13 USING (population, msno)
LEFT JOIN (FROM changes WHERE pair = 23) c23 USING (population, msno)
