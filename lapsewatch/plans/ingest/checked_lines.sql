-- Every delivered line after its file's header, with a finding and its declared fields as text.
WITH lines AS (
    SELECT *, line_id = min(line_id) OVER (PARTITION BY feed, file_name) AS is_header,
           string_split(line_text, ',') AS parts
    FROM csv_lines
    WHERE feed IN ('population', 'members', 'payments', 'activity')
),
fields AS (
    SELECT feed, file_name, line_id, is_header, generate_subscripts(parts, 1) AS place,
           nullif(regexp_replace(unnest(parts), '^[[:space:]]+|[[:space:]]+$', '', 'g'), '') AS text
    FROM lines
),
declared AS (
    SELECT feed, unnest(names) AS name
    FROM (VALUES
        ('population', ['msno', 'is_churn']),
        ('members', ['msno', 'city', 'bd', 'gender', 'registered_via', 'registration_init_time',
                     'expiration_date']),
        ('payments', ['msno', 'payment_method_id', 'payment_plan_days', 'plan_list_price',
                      'actual_amount_paid', 'is_auto_renew', 'is_cancel', 'transaction_date',
                      'membership_expire_date']),
        ('activity', ['msno', 'log_date', 'plays_skipped', 'plays_partial', 'plays_full',
                      'distinct_titles', 'seconds_played'])
    ) feeds(feed, names)
),
places AS (
    SELECT feed, file_name, name, min(place) AS place
    FROM fields JOIN declared USING (feed)
    WHERE is_header AND text = name
    GROUP BY ALL
),
checked AS (
    SELECT line_id, name, text,
           CASE WHEN regexp_full_match(text, '-?[0-9]+(\.0)?')
                THEN try_cast(split_part(text, '.', 1) AS INT) END AS whole,
           CASE WHEN name IN ('msno', 'gender') THEN text
                WHEN name = 'seconds_played'
                    THEN if(regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?'), text, NULL)
                WHEN name LIKE '%_date' OR name = 'registration_init_time'
                    THEN if(whole BETWEEN 10000000 AND 99999999,
                            try_strptime(whole::VARCHAR, '%Y%m%d')::DATE::VARCHAR, NULL)
                ELSE whole::VARCHAR END AS value
    FROM fields JOIN places USING (feed, file_name, place)
    WHERE text IS NOT NULL
),
records AS (
    SELECT line_id, map_from_entries(list((name, value))) AS field,
           bool_or(value IS NULL) AS unreadable
    FROM checked
    GROUP BY line_id
)
SELECT feed, file_name, line.line_id, field,
       CASE WHEN regexp_full_match(line.line_text, '[[:space:]]*') THEN 'blank'
            WHEN len(line.parts) <> len(header.parts) THEN 'wrong_width'
            WHEN field['msno'] IS NULL THEN 'missing_key'
            WHEN unreadable THEN 'bad_value'
            WHEN feed = 'population' AND coalesce(field['is_churn'], '') NOT IN ('0', '1')
                THEN 'bad_value'
            ELSE 'accepted' END AS finding
FROM (FROM lines WHERE NOT is_header) line
JOIN (FROM lines WHERE is_header) header USING (feed, file_name)
LEFT JOIN records ON records.line_id = line.line_id
