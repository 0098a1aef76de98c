SELECT (row_number() OVER (ORDER BY transaction_date NULLS LAST, seq))::INT AS row_no, *
FROM payments
WHERE msno = (
    SELECT max(msno)
    FROM (SELECT DISTINCT msno FROM payments WHERE is_cancel = 1 ORDER BY msno LIMIT 151)
)
