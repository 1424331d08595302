-- Both ends of every observation, repeats and NULLs kept.
SELECT observed_at, node_1 AS value, type_1 AS type FROM id_pairs
UNION ALL
SELECT observed_at, node_2 AS value, type_2 AS type FROM id_pairs
