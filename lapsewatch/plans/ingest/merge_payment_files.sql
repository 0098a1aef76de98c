-- uses: load_payment_files
SELECT * EXCLUDE (seq), 'stored' AS origin FROM payments
UNION ALL
SELECT *, 'delivered'
FROM (
    SELECT * EXCLUDE (file_name) REPLACE (
        strftime(transaction_date, '%Y%m%d')::INT AS transaction_date,
        strftime(membership_expire_date, '%Y%m%d')::INT AS membership_expire_date
    )
    FROM load_payment_files
    EXCEPT
    SELECT * EXCLUDE (seq) FROM payments
)
