-- The stream ends with the same record as a single computation.
-- uses: dashboard_metrics
SELECT * FROM dashboard_metrics
