-- Shipments per recipient province.
-- uses: star_schema_load
SELECT destination_province, count(*) AS shipments FROM star_schema_load GROUP BY ALL
