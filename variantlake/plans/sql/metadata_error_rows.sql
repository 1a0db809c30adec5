-- Lab export rows once per failed metadata rule.
SELECT export_file, row_no, 'Nulo en tumor_type' AS reason FROM lab_exports WHERE tumor_type IS NULL UNION ALL
SELECT export_file, row_no, 'Nulo en sex' FROM lab_exports WHERE sex IS NULL UNION ALL
SELECT export_file, row_no, 'Nulo en age' FROM lab_exports WHERE age IS NULL UNION ALL
SELECT export_file, row_no, 'Nulo en neighborhood' FROM lab_exports WHERE neighborhood IS NULL UNION ALL
SELECT export_file, row_no, 'Valor de Sexo Inválido' FROM lab_exports WHERE sex IS NOT NULL AND lower(sex) NOT IN ('m','f') UNION ALL
SELECT export_file, row_no, 'Edad fuera de 0-100' FROM lab_exports WHERE TRY_CAST(age AS DOUBLE) < 0 OR TRY_CAST(age AS DOUBLE) > 100
