-- uses: roster
SELECT * REPLACE (if(isnan(seconds_played), NULL, seconds_played) AS seconds_played)
FROM activity_logs
WHERE msno IN (SELECT msno FROM roster)
