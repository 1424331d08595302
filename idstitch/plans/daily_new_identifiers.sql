-- Identifiers first seen on each day of the standard window, per type.
WITH w AS (SELECT * FROM id_pairs WHERE observed_at >= TIMESTAMP '2023-07-12 00:00:00'),
ends AS (SELECT observed_at, node_1 AS value, type_1 AS type FROM w UNION ALL SELECT observed_at, node_2, type_2 FROM w),
fs AS (SELECT value, type, min(observed_at) AS first_seen FROM ends GROUP BY value, type)
SELECT CAST(first_seen AS DATE) AS day, type, CAST(count(*) AS BIGINT) AS n_new FROM fs GROUP BY 1, 2
