-- uses: roster
SELECT attribute, value, count(*) AS payment_count
FROM payments UNPIVOT (value FOR attribute IN (payment_method_id, transaction_date))
WHERE msno IN (SELECT msno FROM roster)
GROUP BY attribute, value
