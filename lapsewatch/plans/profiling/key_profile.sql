-- uses: table_keys
SELECT table_name,
       coalesce(sum(times), 0)::BIGINT AS row_count,
       column_count,
       count(msno) AS distinct_keys,
       coalesce(max(times) FILTER (msno IS NULL), 0) AS null_keys,
       distinct_keys = row_count AS key_is_unique,
       coalesce(max(times) FILTER (msno IS NOT NULL), 0) AS max_rows_per_key
FROM (VALUES ('train_population', 2), ('score_population', 2), ('members', 7), ('payments', 10),
             ('activity_logs', 7)) shapes(table_name, column_count)
LEFT JOIN (SELECT *, count(*) AS times FROM table_keys GROUP BY ALL) USING (table_name)
GROUP BY table_name, column_count
