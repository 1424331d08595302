-- The standardised pairs read back from the stored table: equal to the input rows.
SELECT observed_at, node_1, type_1, node_2, type_2, edge_source FROM id_pairs
