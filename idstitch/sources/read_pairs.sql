-- Every upload line as a typed observation; the time is NULL unless the text has the exact layout and a real date.
WITH m AS (SELECT *, regexp_extract("timestamp", '^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2}):(\d{2})(\.\d{1,6})?$',
                                    ['y', 'mo', 'd', 'h', 'mi', 's', 'f']) AS g
           FROM pair_uploads)
SELECT file_name, line_no, loaded_at,
       CASE WHEN g.y <> '' AND TRY_CAST(g.h AS INT) <= 23 AND TRY_CAST(g.mi AS INT) <= 59 AND TRY_CAST(g.s AS INT) <= 59
            THEN TRY_CAST(g.y || '-' || g.mo || '-' || g.d || ' ' || lpad(g.h, 2, '0') || ':' || g.mi || ':' || g.s || g.f
                          AS TIMESTAMP) END AS observed_at,
       node_1, type_1, node_2, type_2, edge_source, "group" AS expected_group
FROM m
