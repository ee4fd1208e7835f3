-- The current state of each manifest.
-- uses: manifest_creations
SELECT m.manifest_id, coalesce(m.truck_id, '') AS truck_id, coalesce(m.driver_name, '') AS driver_name,
       CASE c.kind WHEN 'finalize' THEN 'FINALIZED' WHEN 'depart' THEN 'DEPARTED' WHEN 'receive' THEN 'ARRIVED'
                   ELSE 'CREATED' END AS status,
       m.received_at AS created_at, coalesce(c.received_at, m.received_at) AS status_at
FROM manifest_creations m
LEFT JOIN manifest_calls c
       ON c.manifest_id = m.manifest_id AND c.call_id > m.call_id AND c.kind IN ('finalize', 'depart', 'receive')
QUALIFY row_number() OVER (PARTITION BY m.manifest_id ORDER BY c.call_id DESC) = 1
