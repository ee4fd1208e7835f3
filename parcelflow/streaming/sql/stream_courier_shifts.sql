-- Each courier's pings, cut at silences of over 30 minutes.
WITH breaks AS (
    SELECT courier_id, pinged_at,
           pinged_at > lag(pinged_at) OVER (PARTITION BY courier_id ORDER BY pinged_at) + INTERVAL 30 MINUTE
               AS after_break
    FROM (SELECT DISTINCT * FROM courier_pings WHERE courier_id <> '')
)
SELECT courier_id, min(pinged_at) AS started_at, max(pinged_at) AS ended_at, count(*) AS pings
FROM (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY courier_id ORDER BY pinged_at) AS shift FROM breaks
)
GROUP BY courier_id, shift
