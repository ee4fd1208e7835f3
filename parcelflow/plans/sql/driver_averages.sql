-- The dashboard's courier means.
-- uses: star_schema_load
SELECT coalesce(avg(driver_earnings), 0) AS driver_avg_earnings, coalesce(avg(driver_rating), 0) AS driver_avg_rating
FROM star_schema_load
WHERE courier_id <> 'N/A'
