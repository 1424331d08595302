-- Values seen with two or more distinct non-null types.
WITH ends AS (SELECT node_1 AS value, type_1 AS type FROM id_pairs UNION ALL SELECT node_2, type_2 FROM id_pairs)
SELECT value, CAST(count(DISTINCT type) AS BIGINT) AS n_types, list_sort(list(DISTINCT type)) AS types,
       CAST(count(*) AS BIGINT) AS n_ends
FROM ends WHERE value IS NOT NULL AND type IS NOT NULL GROUP BY value HAVING count(DISTINCT type) >= 2
