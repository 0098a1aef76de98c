-- uses: checked_lines
SELECT file_name,
       field['msno'] AS msno,
       field['payment_method_id']::INT AS payment_method_id,
       field['payment_plan_days']::INT AS payment_plan_days,
       field['plan_list_price']::INT AS plan_list_price,
       field['actual_amount_paid']::INT AS actual_amount_paid,
       field['is_auto_renew']::INT AS is_auto_renew,
       field['is_cancel']::INT AS is_cancel,
       field['transaction_date']::DATE AS transaction_date,
       field['membership_expire_date']::DATE AS membership_expire_date
FROM checked_lines
WHERE feed = 'payments' AND finding = 'accepted'
