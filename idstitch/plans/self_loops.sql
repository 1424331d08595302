-- Rows whose two values are equal, per value and types.
SELECT node_1 AS value, type_1, type_2, CAST(count(*) AS BIGINT) AS n_rows, min(observed_at) AS first_seen
FROM id_pairs WHERE node_1 = node_2 GROUP BY node_1, type_1, type_2
