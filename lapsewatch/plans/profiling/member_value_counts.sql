-- uses: roster, dated_members
SELECT attribute, value, count(*) AS member_count
FROM (
    SELECT m.city::VARCHAR AS city,
           m.bd::VARCHAR AS bd,
           if(m.bd BETWEEN 0 AND 100, m.bd::VARCHAR, NULL) AS bd_0_100,
           if(m.bd BETWEEN 10 AND 80, m.bd::VARCHAR, NULL) AS bd_10_80,
           coalesce(m.gender, 'nan') AS gender,
           coalesce(m.registered_via::VARCHAR, 'nan') AS registered_via,
           coalesce(m.registration_init_time::VARCHAR, 'nan') AS registration_init_time,
           strftime(registered_on, '%Y') AS registration_init_year
    FROM dated_members m
    WHERE msno IN (SELECT msno FROM roster)
) UNPIVOT (value FOR attribute IN (COLUMNS(*)))
GROUP BY attribute, value
