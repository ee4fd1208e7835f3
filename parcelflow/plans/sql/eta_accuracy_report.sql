-- Prediction errors by month and service.
-- uses: dated_shipments
SELECT year, month_num, service_type, count(*) AS shipments, count(actual_duration_hours) AS measured,
       avg(abs(eta_prediction_error)) AS mae_hours, avg(actual_duration_hours) AS avg_duration_hours
FROM dated_shipments
GROUP BY ALL
