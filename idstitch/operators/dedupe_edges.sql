-- One edge per ordered node pair with its earliest sighting (value-alone matching).
WITH w AS (SELECT * FROM id_pairs WHERE observed_at >= TIMESTAMP '2023-07-12 00:00:00'),
ends AS (SELECT node_1 AS value, type_1 AS type FROM w UNION ALL SELECT node_2, type_2 FROM w),
d AS (SELECT CAST(row_number() OVER (ORDER BY value ASC NULLS LAST, type ASC NULLS LAST) AS BIGINT) AS node_id, value, type
      FROM (SELECT DISTINCT value, type FROM ends)),
enc AS (SELECT w.observed_at, s.node_id AS src, w.type_1, t.node_id AS dst, w.type_2, w.edge_source
        FROM w JOIN d s ON w.node_1 = s.value JOIN d t ON w.node_2 = t.value)
SELECT observed_at, src, type_1, dst, type_2, edge_source FROM enc
QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY observed_at ASC NULLS LAST, edge_source ASC NULLS LAST,
                           type_1 ASC NULLS LAST, type_2 ASC NULLS LAST) = 1
