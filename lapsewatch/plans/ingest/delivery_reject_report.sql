-- uses: checked_lines
SELECT feed, file_name,
       count(finding) AS data_lines,
       count(*) FILTER (finding = 'blank') AS blank_lines,
       count(*) FILTER (finding = 'wrong_width') AS wrong_width,
       count(*) FILTER (finding = 'missing_key') AS missing_key,
       count(*) FILTER (finding = 'bad_value') AS bad_value,
       count(*) FILTER (finding = 'accepted') AS accepted
FROM csv_lines LEFT JOIN checked_lines USING (feed, file_name, line_id)
WHERE feed IN ('population', 'members', 'payments', 'activity')
GROUP BY feed, file_name
