-- uses: transaction_profile
SELECT * FROM transaction_profile WHERE population = 'score'
