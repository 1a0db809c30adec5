-- Catalogue hits per distinct (gene, cDNA change, protein change) key: gene equality
-- plus any of six change tests; a catalogue row counts once per key.
WITH d AS (
  SELECT DISTINCT description FROM variants WHERE description IS NOT NULL
), k0 AS (
  SELECT NULLIF(regexp_extract(description, '\(([^)]+)\)', 1), '') AS gene,
         NULLIF(regexp_extract(description, '(c\.[^ )]+)', 1), '') AS hgvs_c,
         NULLIF(regexp_extract(description, '\((p\.[^)]+)\)', 1), '') AS hgvs_p
  FROM d
), k1 AS (
  SELECT gene, hgvs_c, regexp_replace(hgvs_p, '^p\.', '') AS aa3 FROM k0
), keys AS (
  SELECT DISTINCT gene, hgvs_c, aa3,
    CASE WHEN regexp_matches(aa3, '^[A-Za-z]{3}[0-9]+[A-Za-z=*]{0,3}$') THEN
      coalesce(CASE substr(aa3, 1, 3)
        WHEN 'Ala' THEN 'A' WHEN 'Arg' THEN 'R' WHEN 'Asn' THEN 'N' WHEN 'Asp' THEN 'D'
        WHEN 'Cys' THEN 'C' WHEN 'Gln' THEN 'Q' WHEN 'Glu' THEN 'E' WHEN 'Gly' THEN 'G'
        WHEN 'His' THEN 'H' WHEN 'Ile' THEN 'I' WHEN 'Leu' THEN 'L' WHEN 'Lys' THEN 'K'
        WHEN 'Met' THEN 'M' WHEN 'Phe' THEN 'F' WHEN 'Pro' THEN 'P' WHEN 'Ser' THEN 'S'
        WHEN 'Thr' THEN 'T' WHEN 'Trp' THEN 'W' WHEN 'Tyr' THEN 'Y' WHEN 'Val' THEN 'V'
        WHEN 'Ter' THEN '*' END, substr(aa3, 1, 3)) || substr(aa3, 4)
    END AS aa1
  FROM k1
  WHERE gene IS NOT NULL AND aa3 IS NOT NULL
), c AS (
  SELECT *, row_number() OVER () AS rid,
    replace(split_part(hgvsp, ':', 2), 'p.', '') AS hgvsp_clean,
    replace(mutation_aa, 'p.', '') AS mutaa_clean
  FROM somatic_catalog
), hits AS (
  SELECT DISTINCT k.gene, k.hgvs_c, k.aa3, k.aa1, c.rid,
    coalesce(contains(lower(c.mutation_somatic_status), 'somatic'), false) AS somatic
  FROM keys k JOIN c ON c.gene_symbol = k.gene AND (
       c.mutaa_clean = k.aa3 OR c.mutaa_clean = k.aa1
    OR c.hgvsp_clean = k.aa3 OR c.hgvsp_clean = k.aa1
    OR c.mutation_cds = k.hgvs_c OR ends_with(c.hgvsc, ':' || k.hgvs_c))
)
SELECT k.gene, k.hgvs_c, k.aa3, k.aa1,
  CAST(count(h.rid) AS BIGINT) AS hits_total,
  CAST(count(h.rid) FILTER (WHERE h.somatic) AS BIGINT) AS hits_somatic
FROM keys k LEFT JOIN hits h
  ON h.gene IS NOT DISTINCT FROM k.gene AND h.hgvs_c IS NOT DISTINCT FROM k.hgvs_c
 AND h.aa3 IS NOT DISTINCT FROM k.aa3 AND h.aa1 IS NOT DISTINCT FROM k.aa1
GROUP BY ALL
