-- The first create call of each manifest.
SELECT *
FROM manifest_calls
WHERE kind = 'create' AND manifest_id <> ''
QUALIFY row_number() OVER (PARTITION BY manifest_id ORDER BY call_id) = 1
