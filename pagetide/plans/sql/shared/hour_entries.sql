-- One row per entry of a stored map.
SELECT time_start, time_end, bots_only, unnest(map_keys(statistics)) AS domain, unnest(map_values(statistics)) AS n
FROM $hours
