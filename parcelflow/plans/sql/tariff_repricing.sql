-- Charged and current prices of the stored orders.
-- uses: priced_shipments
SELECT date_trunc('month', created_at)::DATE AS order_month, service_type, surcharge_percent,
       count(*) AS order_count, sum(charged) AS charged, sum(tarif_total) AS repriced,
       sum(carriage * zone_multiplier - carriage) AS surcharge
FROM priced_shipments
WHERE request_id IS NULL
GROUP BY ALL
