SELECT ['location_level', 'location', 'level', 'all'][grouping(location, level) + 1] AS grain,
       location, level AS seniority, count(*) AS postings,
       count(DISTINCT url) AS adverts, count(DISTINCT company) AS employers
FROM probed
WHERE level <> 0
GROUP BY CUBE (location, level)
HAVING count(*) > 0
