-- The stored pair table after the stream: each distinct complete row once.
SELECT DISTINCT observed_at, node_1, type_1, node_2, type_2, edge_source, expected_group
FROM id_pairs
WHERE observed_at IS NOT NULL AND node_1 IS NOT NULL AND node_2 IS NOT NULL
