-- Variant-tumour rows with cleaned group and gene.
WITH tg0 AS (
  SELECT v.id, lower(regexp_replace(vt.tumor_name, '^\s+|\s+$', '', 'g')) AS tumor_group,
    (SELECT CASE WHEN g IS NULL OR g = '' OR (starts_with(lower(g), 'chr') AND contains(g, ':')) THEN NULL ELSE g END FROM (SELECT trim(coalesce(nullif(regexp_extract(list_filter(regexp_extract_all(v.description, '\(([A-Za-z0-9._-]+)\)', 1), lambda t: NOT (starts_with(t, 'c.') OR starts_with(t, 'p.')))[1], '.*', 0), ''), nullif(regexp_extract(v.description, '^([A-Za-z0-9._-]+)\s*\(', 1), ''))) AS g)) AS gene
  FROM variants v JOIN variant_tumors vt ON vt.id = v.id
), tg AS (
  SELECT * FROM tg0 WHERE tumor_group IS NOT NULL AND tumor_group <> '' AND gene IS NOT NULL AND gene <> ''
    AND tumor_group NOT IN ('nan','none','sangre','blood','plasma','ffpe','liquido pleural','líquido pleural','parafina','tumor en parafina')
)
SELECT id, tumor_group, gene FROM tg
