-- Files delivered more than once; identical when every delivery repeats the first one's lines exactly.
WITH once AS (SELECT * FROM pair_uploads QUALIFY row_number() OVER (PARTITION BY file_name, line_no, loaded_at) = 1),
files AS (SELECT file_name, CAST(count(DISTINCT loaded_at) AS BIGINT) AS n_deliveries,
                 min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
                 CAST(count(DISTINCT line_no) AS BIGINT) AS n_lines
          FROM once GROUP BY file_name HAVING count(DISTINCT loaded_at) >= 2),
firsts AS (SELECT o.* FROM once o JOIN files f ON o.file_name = f.file_name AND o.loaded_at = f.first_loaded_at),
laters AS (SELECT o.* FROM once o JOIN files f ON o.file_name = f.file_name AND o.loaded_at <> f.first_loaded_at),
n_first AS (SELECT file_name, count(*) AS n FROM firsts GROUP BY file_name),
per_delivery AS (
  SELECT l.file_name, l.loaded_at, count(*) AS n,
         bool_and(f.line_no IS NOT NULL
                  AND l."timestamp" IS NOT DISTINCT FROM f."timestamp" AND l.node_1 IS NOT DISTINCT FROM f.node_1
                  AND l.type_1 IS NOT DISTINCT FROM f.type_1 AND l.node_2 IS NOT DISTINCT FROM f.node_2
                  AND l.type_2 IS NOT DISTINCT FROM f.type_2 AND l.edge_source IS NOT DISTINCT FROM f.edge_source
                  AND l."group" IS NOT DISTINCT FROM f."group") AS all_same
  FROM laters l LEFT JOIN firsts f ON l.file_name = f.file_name AND l.line_no = f.line_no
  GROUP BY l.file_name, l.loaded_at),
verdict AS (SELECT d.file_name, bool_and(d.all_same AND d.n = nf.n) AS identical
            FROM per_delivery d JOIN n_first nf USING (file_name) GROUP BY d.file_name)
SELECT f.file_name, f.n_deliveries, f.first_loaded_at, f.last_loaded_at, f.n_lines, v.identical
FROM files f JOIN verdict v USING (file_name)
