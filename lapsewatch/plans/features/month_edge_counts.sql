-- uses: transaction_profile
SELECT population, msno, COLUMNS('_is_month_(start|end)$')
FROM transaction_profile
