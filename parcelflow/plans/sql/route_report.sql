-- Volume and revenue per route.
-- uses: star_schema_load
SELECT origin_province, destination_city, count(*) AS shipments, sum(tarif_total) AS revenue
FROM star_schema_load
GROUP BY ALL
