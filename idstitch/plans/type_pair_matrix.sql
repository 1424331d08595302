-- Rows, distinct value pairs and sources per (type_1, type_2).
SELECT type_1, type_2, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT row(node_1, node_2)) AS BIGINT) AS n_pairs,
       CAST(count(DISTINCT edge_source) AS BIGINT) AS n_sources
FROM id_pairs GROUP BY type_1, type_2
