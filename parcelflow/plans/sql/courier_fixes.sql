-- The distinct pings that carry a position.
SELECT DISTINCT *
FROM courier_pings
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
