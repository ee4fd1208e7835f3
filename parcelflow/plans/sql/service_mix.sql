-- Shipments per service.
-- uses: star_schema_load
SELECT service_type, count(*) AS shipments FROM star_schema_load GROUP BY ALL
