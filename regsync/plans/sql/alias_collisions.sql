-- Patient ids shared by several distinct EPIC aliases once cut to four characters,
-- plus the cohort members without such an alias when there are two or more.
WITH m AS (SELECT DISTINCT subjectid FROM cohort_members),
e AS (SELECT a.* FROM subject_aliases a JOIN m USING (subjectid)
      WHERE a.alias_type = 'EPIC' AND a.alias_term1 IS NOT NULL)
SELECT right(alias_term1, 4) AS suffix, CAST(count(DISTINCT alias_term1) AS BIGINT) AS alias_terms,
       CAST(count(DISTINCT subjectid) AS BIGINT) AS subjects
FROM e GROUP BY 1 HAVING count(DISTINCT alias_term1) >= 2
UNION ALL
SELECT NULL, 0, CAST(count(*) AS BIGINT) FROM m WHERE subjectid NOT IN (SELECT subjectid FROM e)
HAVING count(*) >= 2
