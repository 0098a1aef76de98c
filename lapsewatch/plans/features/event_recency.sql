-- uses: transaction_profile
SELECT population, msno, COLUMNS('^last_.*_to_end$')
FROM transaction_profile
