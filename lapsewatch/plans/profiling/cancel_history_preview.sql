SELECT (row_number() OVER (ORDER BY msno, transaction_date NULLS LAST, seq))::INT AS row_no, *
FROM payments
WHERE msno IN (SELECT msno FROM payments WHERE is_cancel = 1)
QUALIFY row_no <= 30000
