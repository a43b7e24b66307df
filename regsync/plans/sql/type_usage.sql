-- Episodes and subjects per treatment type id, including unknown and unused types.
WITH u AS (
  SELECT treatmenttypeid, count(DISTINCT treatmentid) AS episodes, count(DISTINCT subjectid) AS subjects
  FROM treatment_episodes GROUP BY treatmenttypeid
)
SELECT coalesce(u.treatmenttypeid, t.treatmenttypeid) AS treatmenttypeid, t.treatmenttype, t.class,
       CAST(coalesce(u.episodes, 0) AS BIGINT) AS episodes, CAST(coalesce(u.subjects, 0) AS BIGINT) AS subjects
FROM u FULL OUTER JOIN treatment_types t ON u.treatmenttypeid IS NOT DISTINCT FROM t.treatmenttypeid
