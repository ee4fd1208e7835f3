-- The runs of a waybill's AT_HUB scans at one hub, found as islands of consecutive steps.
-- uses: tracking_timeline
WITH at_hub AS (
    SELECT *, step - row_number() OVER (PARTITION BY awb, location_code ORDER BY step) AS island
    FROM tracking_timeline
    WHERE activity_code = 'AT_HUB' AND location_code <> ''
), runs AS (
    SELECT awb, location_code, min(scanned_at) AS started_at, max(step) + 1 AS step
    FROM at_hub
    GROUP BY awb, location_code, island
)
SELECT r.location_code, started_at, scanned_at AS ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 / 3600 AS hours
FROM runs r LEFT JOIN tracking_timeline USING (awb, step)
