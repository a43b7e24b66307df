-- EDSS at each subject's first and last scored visit and the difference.
WITH v AS (SELECT DISTINCT visitid, subjectid, examdate FROM clinic_visits WHERE examdate IS NOT NULL),
e AS (SELECT visitid, max(actualedss) AS edss FROM visit_tests WHERE actualedss IS NOT NULL GROUP BY visitid),
s AS (SELECT v.visitid, v.subjectid, v.examdate, e.edss FROM v JOIN e USING (visitid)),
b AS (SELECT subjectid, min(examdate) AS first_date, max(examdate) AS last_date,
             count(DISTINCT visitid) AS n FROM s GROUP BY subjectid),
f AS (SELECT s.subjectid, max(s.edss) AS edss FROM s JOIN b ON s.subjectid = b.subjectid AND s.examdate = b.first_date GROUP BY s.subjectid),
l AS (SELECT s.subjectid, max(s.edss) AS edss FROM s JOIN b ON s.subjectid = b.subjectid AND s.examdate = b.last_date GROUP BY s.subjectid)
SELECT b.subjectid, b.first_date, CAST(f.edss AS DECIMAL(3,1)) AS first_edss,
       b.last_date, CAST(l.edss AS DECIMAL(3,1)) AS last_edss,
       CAST(l.edss - f.edss AS DECIMAL(4,1)) AS edss_change, CAST(b.n AS BIGINT) AS scored_visits
FROM b JOIN f USING (subjectid) JOIN l USING (subjectid)
