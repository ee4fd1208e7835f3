-- The stream ends with the same shipments as a single load.
-- uses: star_schema_load
SELECT * FROM star_schema_load
