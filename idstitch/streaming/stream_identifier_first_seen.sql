-- Running per-identifier summary after the whole stream: first and last sighting and ends carried.
WITH ends AS (SELECT observed_at, node_1 AS value, type_1 AS type FROM id_pairs
              UNION ALL SELECT observed_at, node_2, type_2 FROM id_pairs)
SELECT value, type, min(observed_at) AS first_seen, max(observed_at) AS last_seen, CAST(count(*) AS BIGINT) AS n_ends
FROM ends WHERE value IS NOT NULL GROUP BY value, type
