-- Identifiers paired with at least 50 distinct other identifiers over the whole stream.
WITH links AS (SELECT node_1 AS value, type_1 AS type, node_2 AS p_value, type_2 AS p_type FROM id_pairs
               WHERE node_1 IS NOT NULL AND node_2 IS NOT NULL
               UNION ALL
               SELECT node_2, type_2, node_1, type_1 FROM id_pairs
               WHERE node_1 IS NOT NULL AND node_2 IS NOT NULL),
others AS (SELECT DISTINCT value, type, p_value, p_type FROM links
           WHERE NOT (value = p_value AND type IS NOT DISTINCT FROM p_type))
SELECT value, type, CAST(count(*) AS BIGINT) AS n_partners FROM others
GROUP BY value, type HAVING count(*) >= 50
