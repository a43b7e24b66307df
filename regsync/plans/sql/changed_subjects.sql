-- Subjects with relapse, visit or treatment rows entered on or after 2024-01-01.
WITH rows AS (
  SELECT subjectid, 'r' AS kind, attackid AS id FROM relapses WHERE entered_at >= TIMESTAMP '2024-01-01 00:00:00'
  UNION SELECT subjectid, 'v', visitid FROM clinic_visits WHERE entered_at >= TIMESTAMP '2024-01-01 00:00:00'
  UNION SELECT subjectid, 't', treatmentid FROM treatment_episodes WHERE entered_at >= TIMESTAMP '2024-01-01 00:00:00'
)
SELECT subjectid, CAST(count(*) FILTER (WHERE kind = 'r') AS BIGINT) AS new_relapses,
       CAST(count(*) FILTER (WHERE kind = 'v') AS BIGINT) AS new_visits,
       CAST(count(*) FILTER (WHERE kind = 't') AS BIGINT) AS new_treatments
FROM rows GROUP BY subjectid
