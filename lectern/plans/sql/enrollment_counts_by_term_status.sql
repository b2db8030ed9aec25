WITH e AS (SELECT DISTINCT * FROM enrollments WHERE enrolled_on IS NOT NULL)
SELECT year(enrolled_on)::INTEGER AS year, CASE WHEN month(enrolled_on) <= 6 THEN 1 ELSE 2 END AS half,
       CASE WHEN status IS NULL THEN NULL
            WHEN lower(strip_accents(rtrim(status))) IN ('ativa', 'cancelada', 'concluida') THEN lower(strip_accents(rtrim(status)))
            ELSE 'other' END AS status,
       count(*) AS n
FROM e GROUP BY 1, 2, 3
