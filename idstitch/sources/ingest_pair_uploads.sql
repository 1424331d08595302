-- Accepted lines of each file's first delivery (retries once), with the parsed observation time.
WITH once AS (SELECT * FROM pair_uploads QUALIFY row_number() OVER (PARTITION BY file_name, line_no, loaded_at) = 1),
firsts AS (SELECT * FROM once QUALIFY loaded_at = min(loaded_at) OVER (PARTITION BY file_name)),
t AS (SELECT *, regexp_replace("timestamp", '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS ts FROM firsts),
m AS (SELECT *, regexp_extract(ts, '^(\d{4})-(\d{2})-(\d{2})[ T](\d{1,2}):(\d{2}):(\d{2})(\.\d{1,6})?$',
                               ['y', 'mo', 'd', 'h', 'mi', 's', 'f']) AS g
      FROM t),
p AS (SELECT *, CASE WHEN g.y <> '' AND TRY_CAST(g.h AS INT) <= 23 AND TRY_CAST(g.mi AS INT) <= 59 AND TRY_CAST(g.s AS INT) <= 59
                     THEN TRY_CAST(g.y || '-' || g.mo || '-' || g.d || ' ' || lpad(g.h, 2, '0') || ':' || g.mi || ':'
                                   || g.s || g.f AS TIMESTAMP) END AS observed_at
      FROM m),
acc AS (SELECT * FROM p
        WHERE "timestamp" <> 'timestamp' AND "timestamp" IS NOT NULL AND node_1 IS NOT NULL AND type_1 IS NOT NULL
          AND node_2 IS NOT NULL AND type_2 IS NOT NULL AND edge_source IS NOT NULL AND observed_at IS NOT NULL)
SELECT file_name, line_no, observed_at, node_1, type_1, node_2, type_2, edge_source, "group" AS expected_group FROM acc
