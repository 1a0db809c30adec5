-- Samples per stored sample-type value.
SELECT sample_type, count(*) AS n FROM samples GROUP BY sample_type
