-- uses: transaction_profile
SELECT population, msno, COLUMNS('^latest_')
FROM transaction_profile
