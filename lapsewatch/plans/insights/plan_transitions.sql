-- uses: known_payments
WITH terms AS (
    SELECT msno, is_churn, nth, attribute, value
    FROM known_payments
    UNPIVOT (value FOR attribute IN
             (payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid))
    WHERE population = 'train'
)
SELECT a.attribute, a.value AS from_value, b.value AS to_value,
       count(*) AS pair_count,
       count(DISTINCT a.msno) AS subscribers,
       count(DISTINCT a.msno) FILTER (a.is_churn = 1) AS churners,
       count(*) / sum(count(*)) OVER (PARTITION BY a.attribute, a.value) AS share
FROM terms a JOIN terms b ON a.msno = b.msno AND a.attribute = b.attribute AND a.nth + 1 = b.nth
GROUP BY a.attribute, a.value, b.value
