-- Matching keys of each distinct description.
WITH d AS (SELECT DISTINCT description FROM variants WHERE description IS NOT NULL),
k AS (
  SELECT description,
    NULLIF(regexp_extract(description, '\(([^)]+)\)', 1), '') AS gene,
    NULLIF(regexp_extract(description, '(c\.[^ )]+)', 1), '') AS hgvs_c,
    NULLIF(regexp_extract(description, '\((p\.[^)]+)\)', 1), '') AS hgvs_p
  FROM d
), k2 AS (SELECT *, regexp_replace(hgvs_p, '^p\.', '') AS aa3 FROM k)
SELECT description, gene, hgvs_c, hgvs_p, aa3,
  CASE WHEN regexp_matches(aa3, '^[A-Za-z]{3}[0-9]+[A-Za-z=*]{0,3}$') THEN
    coalesce(CASE substr(aa3, 1, 3)
      WHEN 'Ala' THEN 'A' WHEN 'Arg' THEN 'R' WHEN 'Asn' THEN 'N' WHEN 'Asp' THEN 'D'
      WHEN 'Cys' THEN 'C' WHEN 'Gln' THEN 'Q' WHEN 'Glu' THEN 'E' WHEN 'Gly' THEN 'G'
      WHEN 'His' THEN 'H' WHEN 'Ile' THEN 'I' WHEN 'Leu' THEN 'L' WHEN 'Lys' THEN 'K'
      WHEN 'Met' THEN 'M' WHEN 'Phe' THEN 'F' WHEN 'Pro' THEN 'P' WHEN 'Ser' THEN 'S'
      WHEN 'Thr' THEN 'T' WHEN 'Trp' THEN 'W' WHEN 'Tyr' THEN 'Y' WHEN 'Val' THEN 'V'
      WHEN 'Ter' THEN '*' END, substr(aa3, 1, 3)) || substr(aa3, 4)
  END AS aa1
FROM k2
