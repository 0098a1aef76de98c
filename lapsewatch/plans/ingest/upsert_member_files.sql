-- uses: checked_lines
WITH newest AS (
    SELECT field['msno'] AS msno,
           field['city']::INT,
           field['bd']::INT,
           field['gender'],
           field['registered_via']::INT,
           replace(field['registration_init_time'], '-', '')::INT,
           replace(field['expiration_date'], '-', '')::INT
    FROM checked_lines
    WHERE feed = 'members' AND finding = 'accepted'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY field['msno'])
)
SELECT *, 'kept' AS origin FROM members WHERE msno NOT IN (SELECT msno FROM newest)
UNION ALL
SELECT *, if(msno IN (SELECT msno FROM members), 'updated', 'inserted') FROM newest
