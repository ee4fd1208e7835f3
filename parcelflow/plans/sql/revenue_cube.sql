-- Volume and revenue in all 32 groupings.
-- uses: dated_shipments
SELECT year, quarter, month_num, service_type, has_insurance, has_packing, count(*) AS shipments,
       sum(tarif_total) AS revenue
FROM dated_shipments
GROUP BY ROLLUP (year, quarter, month_num), CUBE (service_type, has_insurance, has_packing)
HAVING count(*) > 0
