SELECT min(name) AS name_key, count(DISTINCT person_id) AS n_people, count(DISTINCT name) AS n_spellings
FROM people WHERE name IS NOT NULL
GROUP BY lower(strip_accents(rtrim(name))) HAVING count(DISTINCT person_id) >= 2
