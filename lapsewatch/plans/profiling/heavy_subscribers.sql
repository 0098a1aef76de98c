-- uses: table_keys
SELECT table_name, msno, count(*) AS estimated_rows,
       (sum(count(*)) OVER (PARTITION BY table_name))::BIGINT AS total_rows
FROM table_keys
WHERE table_name IN ('activity_logs', 'payments') AND msno IS NOT NULL
GROUP BY table_name, msno
QUALIFY 200 * estimated_rows > total_rows
