WITH days AS (
    SELECT seq,
           CASE WHEN COLUMNS('.*_date') BETWEEN 10000000 AND 99999999
                THEN try_strptime(COLUMNS('.*_date')::VARCHAR, '%Y%m%d')::DATE END AS "\0"
    FROM payments
)
SELECT *,
       day(transaction_date) = 1 AS transaction_date_is_month_start,
       day(transaction_date + 1) = 1 AS transaction_date_is_month_end,
       day(membership_expire_date) = 1 AS membership_expire_date_is_month_start,
       day(membership_expire_date + 1) = 1 AS membership_expire_date_is_month_end,
       (membership_expire_date - transaction_date)::INT AS days_covered
FROM days
