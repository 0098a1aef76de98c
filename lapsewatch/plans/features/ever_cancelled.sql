-- uses: transaction_profile
SELECT population, msno, exist_cancel, (trans_cancel_time > 0)::INTEGER AS has_cancelled
FROM transaction_profile
