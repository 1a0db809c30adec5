-- Preferred genome accession per transcript.
WITH p AS (SELECT DISTINCT tx_ac, alt_ac FROM exons),
r AS (SELECT *, row_number() OVER (PARTITION BY tx_ac ORDER BY
  CASE WHEN starts_with(alt_ac, 'NC_') THEN 0 ELSE 1 END,
  coalesce(TRY_CAST(regexp_extract(alt_ac, '\.([0-9]+)$', 1) AS INTEGER), -1) DESC, alt_ac) AS rk FROM p)
SELECT tx_ac, alt_ac FROM r WHERE rk = 1
