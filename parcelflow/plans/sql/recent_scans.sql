-- The 100 newest scans.
-- uses: scan_ingest
SELECT row_number() OVER (ORDER BY scanned_at DESC, scan_id DESC)::INT AS list_position, * EXCLUDE (received_at)
FROM scan_ingest
QUALIFY list_position <= 100
