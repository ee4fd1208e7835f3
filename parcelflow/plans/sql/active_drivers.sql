-- The dashboard's courier count.
-- uses: star_schema_load
SELECT count(DISTINCT courier_id) AS driver_active_count FROM star_schema_load WHERE courier_id <> 'N/A'
