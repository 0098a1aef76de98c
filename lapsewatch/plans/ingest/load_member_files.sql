-- uses: checked_lines
SELECT file_name,
       field['msno'] AS msno,
       field['city']::INT AS city,
       field['bd']::INT AS bd,
       field['gender'] AS gender,
       field['registered_via']::INT AS registered_via,
       field['registration_init_time']::DATE AS registration_init_time,
       field['expiration_date']::DATE AS expiration_date
FROM checked_lines
WHERE feed = 'members' AND finding = 'accepted'
