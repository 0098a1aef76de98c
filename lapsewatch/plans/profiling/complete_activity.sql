-- uses: complete_logs
SELECT * FROM complete_logs
