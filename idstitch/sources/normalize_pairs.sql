-- Observations in the fixed six-column pair schema, text exactly as received.
SELECT observed_at, node_1, type_1, node_2, type_2, edge_source FROM id_pairs
