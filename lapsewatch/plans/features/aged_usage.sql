-- Each listed subscriber's log rows with their age at the cutoff; one empty row if there are none.
-- uses: roster, complete_logs
SELECT population, msno, cutoff - log_date AS age,
       COLUMNS('^(plays_.*|distinct_titles|seconds_played)$')::DOUBLE AS "metric_\1"
FROM roster LEFT JOIN complete_logs USING (msno)
