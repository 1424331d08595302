-- Identifier pairs seen in both column orders; a is the smaller identifier.
WITH r AS (
  SELECT node_1 AS v1, type_1 AS t1, node_2 AS v2, type_2 AS t2 FROM id_pairs
  WHERE node_1 IS NOT NULL AND node_2 IS NOT NULL AND NOT (node_1 = node_2 AND type_1 IS NOT DISTINCT FROM type_2)),
k AS (
  SELECT CASE WHEN v1 < v2 OR (v1 = v2 AND t1 IS NOT NULL AND (t2 IS NULL OR t1 < t2)) THEN true ELSE false END AS fwd, *
  FROM r)
SELECT CASE WHEN fwd THEN v1 ELSE v2 END AS value_a, CASE WHEN fwd THEN t1 ELSE t2 END AS type_a,
       CASE WHEN fwd THEN v2 ELSE v1 END AS value_b, CASE WHEN fwd THEN t2 ELSE t1 END AS type_b,
       CAST(count(*) FILTER (WHERE fwd) AS BIGINT) AS n_forward, CAST(count(*) FILTER (WHERE NOT fwd) AS BIGINT) AS n_reverse
FROM k GROUP BY 1, 2, 3, 4 HAVING count(*) FILTER (WHERE fwd) > 0 AND count(*) FILTER (WHERE NOT fwd) > 0
