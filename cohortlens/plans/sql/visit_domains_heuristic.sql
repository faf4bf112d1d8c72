-- Each record with the character-heuristic domain of every visit.
SELECT uid, gender_age,
       coalesce(list_transform(visits, lambda v: coalesce(regexp_extract(regexp_extract(v.url, '[a-gi-oqru-z.-][a-z.-]*', 0),
                                                                         '[a-z][a-vx-z-][a-z.-]*', 0), '')), []) AS domains
FROM user_visits
