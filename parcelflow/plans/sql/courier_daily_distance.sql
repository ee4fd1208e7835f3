-- The length of each courier's track per day.
-- uses: courier_fixes
WITH steps AS (
    SELECT *, pinged_at::DATE AS ping_date, lag(latitude) OVER track AS lat, lag(longitude) OVER track AS lng
    FROM courier_fixes
    WHERE courier_id <> ''
    WINDOW track AS (PARTITION BY courier_id, pinged_at::DATE ORDER BY pinged_at, ping_id)
)
SELECT courier_id, ping_date, count(*) AS pings, min(pinged_at) AS first_ping_at, max(pinged_at) AS last_ping_at,
       coalesce(sum(12742 * asin(sqrt(
           sin(radians(latitude - lat) / 2) ^ 2
           + cos(radians(latitude)) * cos(radians(lat)) * sin(radians(longitude - lng) / 2) ^ 2
       ))), 0) AS distance_km
FROM steps
GROUP BY ALL
