-- uses: roster, known_payments
WITH totals AS (
    SELECT r.population, r.msno,
           count(p.seq) AS payment_count,
           count(q.seq) AS pairs,
           max(p.transaction_date) AS last_paid,
           CASE WHEN count(p.seq) > 0
                THEN coalesce(max(p.membership_expire_date), r.cutoff) END AS last_expiry,
           count(*) FILTER (p.plan_list_price = p.actual_amount_paid) AS full_price,
           count(*) FILTER (p.payment_method_id = q.payment_method_id) AS same_method,
           count(*) FILTER (p.payment_plan_days = q.payment_plan_days) AS same_days,
           count(*) FILTER (p.plan_list_price = q.plan_list_price) AS same_price,
           count(*) FILTER (p.actual_amount_paid = q.actual_amount_paid) AS same_paid,
           list(p.transaction_date - q.transaction_date) AS payment_gaps,
           list(p.membership_expire_date - q.membership_expire_date) AS expiry_gaps
    FROM roster r
    LEFT JOIN known_payments p ON p.population = r.population AND p.msno = r.msno
    LEFT JOIN known_payments q
           ON q.population = p.population AND q.msno = p.msno AND q.nth = p.nth - 1
    GROUP BY r.population, r.msno, r.cutoff
)
SELECT population, msno,
       (day(last_paid) = 1)::INT AS trans_date_max_is_month_start,
       (day(last_paid + 1) = 1)::INT AS trans_date_max_is_month_end,
       (day(last_expiry) = 1)::INT AS exp_date_max_is_month_start,
       (day(last_expiry + 1) = 1)::INT AS exp_date_max_is_month_end,
       full_price AS plan_actual_equal_count,
       payment_count - full_price AS plan_actual_noequal_count,
       full_price / nullif(payment_count, 0) AS plan_actual_equal_count_freq,
       (payment_count - full_price) / nullif(payment_count, 0) AS plan_actual_noequal_count_freq,
       pairs - same_method AS payment_method_id_noeq_count,
       same_method AS payment_method_id_eq_count,
       (pairs - same_method) / nullif(pairs, 0) AS payment_method_id_noeq_freq,
       same_method / nullif(pairs, 0) AS payment_method_id_eq_freq,
       pairs - same_days AS payment_plan_days_noeq_count,
       same_days AS payment_plan_days_eq_count,
       (pairs - same_days) / nullif(pairs, 0) AS payment_plan_days_noeq_freq,
       same_days / nullif(pairs, 0) AS payment_plan_days_eq_freq,
       pairs - same_price AS plan_list_price_noeq_count,
       same_price AS plan_list_price_eq_count,
       (pairs - same_price) / nullif(pairs, 0) AS plan_list_price_noeq_freq,
       same_price / nullif(pairs, 0) AS plan_list_price_eq_freq,
       pairs - same_paid AS actual_amount_paid_noeq_count,
       same_paid AS actual_amount_paid_eq_count,
       (pairs - same_paid) / nullif(pairs, 0) AS actual_amount_paid_noeq_freq,
       same_paid / nullif(pairs, 0) AS actual_amount_paid_eq_freq,
       list_max(payment_gaps)::INT AS transaction_date_max,
       list_min(payment_gaps)::INT AS transaction_date_min,
       list_avg(payment_gaps) AS transaction_date_mean,
       list_median(payment_gaps) AS transaction_date_median,
       list_max(expiry_gaps)::INT AS membership_expire_date_max,
       list_min(expiry_gaps)::INT AS membership_expire_date_min,
       list_avg(expiry_gaps) AS membership_expire_date_mean,
       list_median(expiry_gaps) AS membership_expire_date_median
FROM totals
