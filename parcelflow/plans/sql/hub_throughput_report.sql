-- Shipments and mean weight per hub, with subtotals.
-- uses: star_schema_load, dim_warehouse
SELECT CASE WHEN region IS NULL THEN 'total' WHEN city IS NULL THEN 'region'
            WHEN warehouse_id IS NULL THEN 'city' ELSE 'hub' END AS level,
       region, city, warehouse_id, count(*) AS shipments, avg(package_weight) AS avg_weight
FROM star_schema_load JOIN dim_warehouse USING (warehouse_id)
GROUP BY ROLLUP (region, city, warehouse_id)
HAVING count(*) > 0
