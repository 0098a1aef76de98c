-- uses: checked_lines
SELECT file_name, field['msno'] AS msno, field['is_churn']::INT AS is_churn
FROM checked_lines
WHERE feed = 'population' AND finding = 'accepted'
