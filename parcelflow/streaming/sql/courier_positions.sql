-- Each courier's newest ping.
SELECT coalesce(p.courier_id, '') AS courier_id, ping_id, pinged_at, coalesce(latitude, 0) AS latitude,
       coalesce(longitude, 0) AS longitude
FROM courier_pings p
QUALIFY row_number() OVER (PARTITION BY coalesce(p.courier_id, '') ORDER BY pinged_at DESC, ping_id DESC) = 1
