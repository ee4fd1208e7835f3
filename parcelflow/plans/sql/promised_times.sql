-- The deadline that each order's promise text states.
WITH readings AS (
    SELECT awb, eta, created_at, regexp_extract_all(lower(eta), '[^\s\pZ\x0B\x85]+') AS word,
           CASE WHEN regexp_full_match(eta, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                THEN try_cast(eta AS TIMESTAMP) END AS stated,
           CASE WHEN 'hour' IN word[2] THEN 3600 WHEN 'day' IN word[2] THEN 86400 WHEN 'min' IN word[2] THEN 60 END
               AS unit,
           CASE WHEN regexp_full_match(word[1], '[+-]?\d+(\.\d+)?')
                THEN try(created_at + to_microseconds(round(word[1]::DOUBLE * unit * 1e6)::BIGINT)) END AS counted
    FROM parcel_orders
)
SELECT awb, eta,
       CASE WHEN eta = '' THEN 'none'
            WHEN year(stated) BETWEEN 1 AND 9999 THEN 'timestamp'
            WHEN year(counted) BETWEEN 1 AND 9999 THEN 'duration'
            ELSE 'default' END AS basis,
       CASE basis WHEN 'timestamp' THEN stated
                  WHEN 'duration' THEN counted
                  WHEN 'default' THEN created_at + INTERVAL 1 DAY END AS promised_at
FROM readings
