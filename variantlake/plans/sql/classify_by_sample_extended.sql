-- Extended origin class of every lab export row.
SELECT export_file, row_no,
  CASE WHEN translate(lower(regexp_replace(regexp_replace(regexp_replace(sample_type, '^\s+|\s+$', '', 'g'), '[Ãã]­', 'í', 'g'), '[Ãã]¡', 'á', 'g')), 'áéíóúüñàèìòùâêîôû', 'aeiouunaeiouaeiou') IN ('sangre','plasma','suero') THEN 'germinal'
       WHEN translate(lower(regexp_replace(regexp_replace(regexp_replace(sample_type, '^\s+|\s+$', '', 'g'), '[Ãã]­', 'í', 'g'), '[Ãã]¡', 'á', 'g')), 'áéíóúüñàèìòùâêîôû', 'aeiouunaeiouaeiou') IN ('tumor','tumor en parafina','tumor en parafina (ffpe)','liquido pleural') THEN 'somatica'
       WHEN tumor_type IS NOT NULL AND lower(regexp_replace(tumor_type, '^\s+|\s+$', '', 'g')) NOT IN ('', 'nan', 'desconocido') THEN 'somatica'
       ELSE 'desconocida' END AS origin
FROM lab_exports
