-- Key checks: rows with a NULL key, or rows minus distinct key values (NULLs equal).
WITH c AS (
SELECT 'id_pairs.not_null.observed_at' AS check_name, CAST(count(*) FILTER (WHERE observed_at IS NULL) AS BIGINT) AS n_violations FROM id_pairs
UNION ALL SELECT 'id_pairs.not_null.node_1', count(*) FILTER (WHERE node_1 IS NULL) FROM id_pairs
UNION ALL SELECT 'id_pairs.not_null.node_2', count(*) FILTER (WHERE node_2 IS NULL) FROM id_pairs
UNION ALL SELECT 'id_pairs.not_null.type_1', count(*) FILTER (WHERE type_1 IS NULL) FROM id_pairs
UNION ALL SELECT 'id_pairs.not_null.type_2', count(*) FILTER (WHERE type_2 IS NULL) FROM id_pairs
UNION ALL SELECT 'known_ids.unique.node_id', count(*) - (SELECT count(*) FROM (SELECT DISTINCT node_id FROM known_ids)) FROM known_ids
UNION ALL SELECT 'known_ids.unique.value+type', count(*) - (SELECT count(*) FROM (SELECT DISTINCT value, type FROM known_ids)) FROM known_ids
UNION ALL SELECT 'known_ids.not_null.value', count(*) FILTER (WHERE value IS NULL) FROM known_ids
UNION ALL SELECT 'pair_uploads.unique.file_name+line_no+loaded_at', count(*) - (SELECT count(*) FROM (SELECT DISTINCT file_name, line_no, loaded_at FROM pair_uploads)) FROM pair_uploads
UNION ALL SELECT 'pair_uploads.unique.file_name+line_no', count(*) - (SELECT count(*) FROM (SELECT DISTINCT file_name, line_no FROM pair_uploads)) FROM pair_uploads
)
SELECT check_name, CAST(n_violations AS BIGINT) AS n_violations, n_violations = 0 AS passed FROM c
