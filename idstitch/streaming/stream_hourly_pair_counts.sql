-- Sightings per hour and source over the whole stream.
SELECT date_trunc('hour', observed_at) AS window_start, edge_source, CAST(count(*) AS BIGINT) AS n_rows
FROM id_pairs WHERE observed_at IS NOT NULL GROUP BY 1, 2
