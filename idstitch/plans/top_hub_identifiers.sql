-- The fifty identifiers with the most distinct partners, no window.
WITH r AS (SELECT row_number() OVER () AS rid, * FROM id_pairs WHERE node_1 IS NOT NULL AND node_2 IS NOT NULL),
ends AS (SELECT rid, node_1 AS value, type_1 AS type, node_2 AS pv, type_2 AS pt FROM r
         UNION ALL SELECT rid, node_2, type_2, node_1, type_1 FROM r),
per AS (SELECT value, type,
               CAST(count(DISTINCT CASE WHEN NOT (pv = value AND pt IS NOT DISTINCT FROM type) THEN row(pv, pt) END) AS BIGINT) AS n_partners,
               CAST(count(DISTINCT rid) AS BIGINT) AS n_rows
        FROM ends GROUP BY value, type)
SELECT CAST(row_number() OVER (ORDER BY n_partners DESC, n_rows DESC, value ASC NULLS LAST, type ASC NULLS LAST) AS INTEGER) AS rank,
       value, type, n_partners, n_rows
FROM per ORDER BY rank LIMIT 50
