-- uses: transaction_profile
SELECT population, msno, COLUMNS('^max_count_')
FROM transaction_profile
