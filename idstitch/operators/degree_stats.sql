-- Mean and sample standard deviation of edge degree over all edges (value-alone matching).
WITH w AS (SELECT * FROM id_pairs WHERE observed_at >= TIMESTAMP '2023-07-12 00:00:00'),
ends AS (SELECT node_1 AS value, type_1 AS type FROM w UNION ALL SELECT node_2, type_2 FROM w),
d AS (SELECT CAST(row_number() OVER (ORDER BY value ASC NULLS LAST, type ASC NULLS LAST) AS BIGINT) AS node_id, value, type
      FROM (SELECT DISTINCT value, type FROM ends)),
e AS (SELECT DISTINCT s.node_id AS src, t.node_id AS dst
      FROM w JOIN d s ON w.node_1 = s.value JOIN d t ON w.node_2 = t.value),
nd AS (SELECT node_id, CAST(count(*) FILTER (WHERE o) AS BIGINT) AS out_degree,
              CAST(count(*) FILTER (WHERE NOT o) AS BIGINT) AS in_degree
       FROM (SELECT src AS node_id, true AS o FROM e UNION ALL SELECT dst, false FROM e) GROUP BY node_id),
ed AS (SELECT e.src, e.dst, CAST(greatest(a.out_degree, b.in_degree) AS BIGINT) AS edge_degree
       FROM e JOIN nd a ON e.src = a.node_id JOIN nd b ON e.dst = b.node_id)
SELECT CAST(count(*) AS BIGINT) AS n_edges, CAST(avg(edge_degree) AS DOUBLE) AS mean_degree,
       CAST(stddev_samp(edge_degree) AS DOUBLE) AS stddev_degree
FROM ed
