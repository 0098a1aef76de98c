-- uses: complete_logs
SELECT *, date_trunc('month', log_date)::DATE AS log_month FROM complete_logs
