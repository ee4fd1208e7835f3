-- Every valid RFC 3339 text in the messages, with the clock as written and the time in UTC.
-- uses: message_decode
WITH texts AS (
    SELECT occurred_at AS time_text FROM message_decode UNION SELECT timestamp_text FROM message_decode
), parts AS (
    SELECT time_text, unnest(regexp_extract(
        upper(time_text),
        '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(\.\d+)?(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?$',
        ['clock', 'fraction', 'zone']))
    FROM texts
)
SELECT time_text, zone <> '' AND clock[11] = 'T' AS is_strict,
       try_cast(clock || left(fraction, 7) AS TIMESTAMP) AS local_time,
       local_time - to_minutes(CASE WHEN length(zone) = 6
           THEN (zone[1] || '1')::INT * (zone[2:3]::INT * 60 + zone[5:6]::INT) ELSE 0 END) AS utc_time
FROM parts
WHERE local_time IS NOT NULL
