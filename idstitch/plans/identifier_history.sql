-- Lifetime summary of each identifier with a non-null value, no window.
WITH r AS (SELECT row_number() OVER () AS rid, * FROM id_pairs),
ends AS (SELECT rid, observed_at, edge_source, node_1 AS value, type_1 AS type, node_2 AS pv, type_2 AS pt FROM r
         UNION ALL SELECT rid, observed_at, edge_source, node_2, type_2, node_1, type_1 FROM r)
SELECT value, type, min(observed_at) AS first_seen, max(observed_at) AS last_seen,
       CAST(count(DISTINCT rid) AS BIGINT) AS n_rows, CAST(count(DISTINCT edge_source) AS BIGINT) AS n_sources,
       CAST(count(DISTINCT CASE WHEN pv IS NOT NULL AND NOT (pv = value AND pt IS NOT DISTINCT FROM type)
                                THEN row(pv, pt) END) AS BIGINT) AS n_partners
FROM ends WHERE value IS NOT NULL GROUP BY value, type
