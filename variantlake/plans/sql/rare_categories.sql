-- Neighbourhoods seen once.
SELECT neighborhood, count(*) AS count FROM lab_exports WHERE neighborhood IS NOT NULL
GROUP BY neighborhood HAVING count(*) < 2
