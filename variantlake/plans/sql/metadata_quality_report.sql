-- Metadata error counts per field and rule, with a total.
WITH c AS (
  SELECT count(*) FILTER (WHERE tumor_type IS NULL) AS c1, count(*) FILTER (WHERE sex IS NULL) AS c2,
    count(*) FILTER (WHERE age IS NULL) AS c3, count(*) FILTER (WHERE neighborhood IS NULL) AS c4,
    count(*) FILTER (WHERE sex IS NOT NULL AND lower(sex) NOT IN ('m','f')) AS c5,
    count(*) FILTER (WHERE TRY_CAST(age AS DOUBLE) < 0 OR TRY_CAST(age AS DOUBLE) > 100) AS c6,
    (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM lab_exports WHERE neighborhood IS NOT NULL GROUP BY neighborhood HAVING count(*) = 1)) AS c7
  FROM lab_exports
)
SELECT field, error_type, CAST(n AS BIGINT) AS count FROM (
  SELECT 'tumor_type' AS field, 'Valores Nulos (NaN)' AS error_type, c1 AS n FROM c UNION ALL
  SELECT 'sex', 'Valores Nulos (NaN)', c2 FROM c UNION ALL
  SELECT 'age', 'Valores Nulos (NaN)', c3 FROM c UNION ALL
  SELECT 'neighborhood', 'Valores Nulos (NaN)', c4 FROM c UNION ALL
  SELECT 'sex', 'Categoría Inválida', c5 FROM c UNION ALL
  SELECT 'age', 'Rango Inválido (Edad)', c6 FROM c UNION ALL
  SELECT 'neighborhood', 'Categoría Rara/Única', c7 FROM c UNION ALL
  SELECT 'TOTAL', 'TOTAL', c1 + c2 + c3 + c4 + c5 + c6 + c7 FROM c)
