-- Rows that occur two or more times with all seven columns equal.
SELECT observed_at, node_1, type_1, node_2, type_2, edge_source, expected_group, CAST(count(*) AS BIGINT) AS n_copies
FROM id_pairs GROUP BY ALL HAVING count(*) >= 2
