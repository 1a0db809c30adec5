-- Origin class of every sample.
SELECT sample_id, CASE WHEN translate(lower(regexp_replace(regexp_replace(regexp_replace(sample_type, '^\s+|\s+$', '', 'g'), '[Ãã]­', 'í', 'g'), '[Ãã]¡', 'á', 'g')), 'áéíóúüñàèìòùâêîôû', 'aeiouunaeiouaeiou') = 'sangre' THEN 'germinal' WHEN translate(lower(regexp_replace(regexp_replace(regexp_replace(sample_type, '^\s+|\s+$', '', 'g'), '[Ãã]­', 'í', 'g'), '[Ãã]¡', 'á', 'g')), 'áéíóúüñàèìòùâêîôû', 'aeiouunaeiouaeiou') IN ('tumor','tumor en parafina','tumor en parafina (ffpe)','liquido pleural') THEN 'somatica' ELSE 'desconocida' END AS origin FROM samples
