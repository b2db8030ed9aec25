WITH a AS (SELECT DISTINCT * FROM assignments WHERE teacher_id IS NOT NULL)
SELECT teacher_id, count(DISTINCT subject_id) AS n_subjects, coalesce(sum(hours), 0)::BIGINT AS total_hours,
       count(*) FILTER (WHERE lower(strip_accents(rtrim(kind))) = 'titular') AS n_lead
FROM a GROUP BY teacher_id
