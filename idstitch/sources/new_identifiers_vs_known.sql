-- Identifiers of the standard window absent from the stored dictionary.
WITH w AS (SELECT * FROM id_pairs WHERE observed_at >= TIMESTAMP '2023-07-12 00:00:00'),
ends AS (SELECT observed_at, node_1 AS value, type_1 AS type FROM w UNION ALL SELECT observed_at, node_2, type_2 FROM w),
fs AS (SELECT value, type, min(observed_at) AS first_seen FROM ends GROUP BY value, type)
SELECT fs.* FROM fs WHERE NOT EXISTS (
  SELECT 1 FROM known_ids k WHERE k.value IS NOT DISTINCT FROM fs.value AND k.type IS NOT DISTINCT FROM fs.type)
