-- Observations of the standard window (as_of 2025-07-01, 720 days): on or after 2023-07-12.
SELECT * FROM id_pairs WHERE observed_at >= TIMESTAMP '2023-07-12 00:00:00'
