-- Every measure of the two facts.
-- uses: star_schema_load, fact_notification
SELECT coalesce(COLUMNS(*), 0)
FROM (
    SELECT count(*) AS shipments, sum(tarif_total) AS revenue, avg(tarif_total) AS avg_tariff,
           sum(distance_km) AS total_km, avg(distance_km) AS avg_km, avg(package_weight) AS avg_weight,
           avg(volumetric_weight) AS avg_volumetric_weight, avg(predicted_duration_hours) AS avg_predicted_hours,
           avg(actual_duration_hours) AS avg_actual_hours, avg(abs(eta_prediction_error)) AS mae_hours,
           sum(driver_earnings) FILTER (courier_id <> 'N/A') AS total_earnings,
           avg(driver_earnings) FILTER (courier_id <> 'N/A') AS avg_earnings,
           avg(driver_rating) FILTER (courier_id <> 'N/A') AS avg_rating,
           count(DISTINCT courier_id) FILTER (courier_id <> 'N/A') AS active_couriers,
           sum(notification_count)::BIGINT AS shipment_notifications,
           (SELECT count(*) FROM fact_notification) AS notifications,
           (SELECT 100 * avg(success::INT) FROM fact_notification) AS notification_success_rate
    FROM star_schema_load
)
