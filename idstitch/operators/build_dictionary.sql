-- Identifiers of the standard window numbered 1..n by value, then type (code points, NULLs last).
WITH w AS (SELECT * FROM id_pairs WHERE observed_at >= TIMESTAMP '2023-07-12 00:00:00'),
ends AS (SELECT observed_at, node_1 AS value, type_1 AS type FROM w
         UNION ALL SELECT observed_at, node_2, type_2 FROM w),
seen AS (SELECT value, type, min(observed_at) AS first_seen FROM ends GROUP BY value, type)
SELECT CAST(row_number() OVER (ORDER BY value ASC NULLS LAST, type ASC NULLS LAST) AS BIGINT) AS node_id,
       value, type, first_seen
FROM seen
