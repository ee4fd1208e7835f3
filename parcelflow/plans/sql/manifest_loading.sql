-- The outcome of each add call.
-- uses: manifest_creations
SELECT a.call_id, a.manifest_id, a.resi AS awb,
       CASE WHEN m.call_id IS NULL THEN 'unknown_manifest'
            WHEN p.resi IS NULL THEN 'unknown_parcel'
            WHEN row_number() OVER (PARTITION BY m.manifest_id, p.resi ORDER BY a.call_id) > 1 THEN 'duplicate'
            ELSE 'loaded' END AS outcome
FROM manifest_calls a
LEFT JOIN manifest_creations m ON m.manifest_id = a.manifest_id AND m.call_id < a.call_id
LEFT JOIN inbound_packages p ON p.resi = a.resi
WHERE a.kind = 'add'
