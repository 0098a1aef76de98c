-- uses: checked_lines
SELECT file_name,
       field['msno'] AS msno,
       field['log_date']::DATE AS log_date,
       field['plays_skipped']::INT AS plays_skipped,
       field['plays_partial']::INT AS plays_partial,
       field['plays_full']::INT AS plays_full,
       field['distinct_titles']::INT AS distinct_titles,
       field['seconds_played']::DOUBLE AS seconds_played
FROM checked_lines
WHERE feed = 'activity' AND finding = 'accepted'
