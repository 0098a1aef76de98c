-- Payments with a valid date, and both of their dates as calendar dates.
SELECT * FROM (
    SELECT * REPLACE (
        CASE WHEN transaction_date BETWEEN 10000000 AND 99999999
             THEN try_strptime(transaction_date::VARCHAR, '%Y%m%d')::DATE
        END AS transaction_date,
        CASE WHEN membership_expire_date BETWEEN 10000000 AND 99999999
             THEN try_strptime(membership_expire_date::VARCHAR, '%Y%m%d')::DATE
        END AS membership_expire_date
    )
    FROM payments
)
WHERE transaction_date IS NOT NULL
