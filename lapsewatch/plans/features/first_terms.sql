-- uses: transaction_profile
SELECT population, msno, COLUMNS('^start_')
FROM transaction_profile
