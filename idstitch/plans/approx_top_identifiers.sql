-- Exact top twenty identifiers by ends carrying them (within any tolerance).
WITH ends AS (SELECT node_1 AS value, type_1 AS type FROM id_pairs UNION ALL SELECT node_2, type_2 FROM id_pairs),
c AS (SELECT value, type, CAST(count(*) AS BIGINT) AS est_count FROM ends WHERE value IS NOT NULL GROUP BY value, type)
SELECT CAST(row_number() OVER (ORDER BY est_count DESC, value ASC NULLS LAST, type ASC NULLS LAST) AS INTEGER) AS rank,
       value, type, est_count FROM c ORDER BY rank LIMIT 20
