-- Rows, distinct pairs and rows with a NULL end per day and source.
SELECT CAST(observed_at AS DATE) AS day, edge_source, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT row(node_1, type_1, node_2, type_2)) AS BIGINT) AS n_pairs,
       CAST(count(*) FILTER (WHERE node_1 IS NULL OR node_2 IS NULL) AS BIGINT) AS n_null_end
FROM id_pairs GROUP BY 1, 2
