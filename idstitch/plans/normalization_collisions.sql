-- Exact values of one type that meet under the normal form: outer blanks removed, NFC, lower case.
WITH ends AS (SELECT node_1 AS value, type_1 AS type FROM id_pairs UNION ALL SELECT node_2, type_2 FROM id_pairs),
nf AS (SELECT type, value, lower(nfc_normalize(regexp_replace(value, '^[ \t\r\n\x{00A0}]+|[ \t\r\n\x{00A0}]+$', '', 'g'))) AS normal_form
       FROM ends WHERE value IS NOT NULL AND type IS NOT NULL)
SELECT type, normal_form, CAST(count(DISTINCT value) AS BIGINT) AS n_variants,
       list_sort(list_distinct(list(value))) AS variants, CAST(count(*) AS BIGINT) AS n_ends
FROM nf GROUP BY type, normal_form HAVING count(DISTINCT value) >= 2
