-- Every seeded edge and its reversed copy, both carrying the edge's fingerprint, label and scores.
WITH w AS (SELECT * FROM id_pairs WHERE observed_at >= TIMESTAMP '2023-07-12 00:00:00'),
ends AS (SELECT node_1 AS value, type_1 AS type FROM w UNION ALL SELECT node_2, type_2 FROM w),
d AS (SELECT CAST(row_number() OVER (ORDER BY value ASC NULLS LAST, type ASC NULLS LAST) AS BIGINT) AS node_id, value, type
      FROM (SELECT DISTINCT value, type FROM ends)),
e AS (SELECT DISTINCT s.node_id AS src, t.node_id AS dst
      FROM w JOIN d s ON w.node_1 = s.value JOIN d t ON w.node_2 = t.value),
nd AS (SELECT node_id, CAST(count(*) FILTER (WHERE o) AS BIGINT) AS out_degree,
              CAST(count(*) FILTER (WHERE NOT o) AS BIGINT) AS in_degree
       FROM (SELECT src AS node_id, true AS o FROM e UNION ALL SELECT dst, false FROM e) GROUP BY node_id),
ed AS (SELECT e.src, e.dst, CAST(greatest(a.out_degree, b.in_degree) AS BIGINT) AS edge_degree
       FROM e JOIN nd a ON e.src = a.node_id JOIN nd b ON e.dst = b.node_id),
st AS (SELECT count(*) AS n, avg(edge_degree) AS m, stddev_samp(edge_degree) AS sd FROM ed),
sc AS (SELECT ed.*, CASE WHEN st.n <= 1 THEN NULL WHEN st.sd = 0 THEN 0.0 ELSE (edge_degree - st.m) / st.sd END AS z_score
       FROM ed, st),
fl AS (SELECT sc.*, CASE WHEN abs(z_score) > 3.0 THEN 'Outlier' ELSE 'Normal' END AS anomaly FROM sc),
sg AS (SELECT fl.*, md5(CAST(src AS VARCHAR) || ':' || CAST(dst AS VARCHAR)) AS edge_id,
              CAST(CASE WHEN anomaly = 'Normal' THEN row_number() OVER (ORDER BY src, dst) END AS BIGINT) AS group_id
       FROM fl)
SELECT src, dst, edge_id, group_id, edge_degree, CAST(z_score AS DOUBLE) AS z_score, anomaly FROM sg
UNION ALL
SELECT dst, src, edge_id, group_id, edge_degree, CAST(z_score AS DOUBLE) AS z_score, anomaly FROM sg
