-- The dashboard's shipment figures.
-- uses: star_schema_load
SELECT count(*) AS total_delivery, coalesce(sum(tarif_total), 0) AS total_revenue,
       coalesce(avg(actual_duration_hours), 0) AS avg_duration_hours
FROM star_schema_load
