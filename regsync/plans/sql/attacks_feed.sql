-- Relapse feed: every relapse of a cohort member with the EPIC suffix, distinct text rows.
SELECT DISTINCT
  right(a.alias_term1, 4) AS patient_external_identifier,
  coalesce(CAST(r.attackid AS VARCHAR), '') AS external_identifier,
  coalesce(CAST(r.attackyr AS VARCHAR), '') AS year,
  coalesce(CAST(r.attackmo AS VARCHAR), '') AS month,
  coalesce(CAST(r.attackdy AS VARCHAR), '') AS day,
  coalesce(CAST(r."on" AS VARCHAR), '') AS optic_neuritis,
  coalesce(r.onside, '') AS optic_neuritis_side,
  coalesce(CAST(r.cer AS VARCHAR), '') AS cerebellar,
  coalesce(CAST(r.ltm AS VARCHAR), '') AS long_tract_motor,
  coalesce(CAST(r.cog AS VARCHAR), '') AS cognitive,
  coalesce(CAST(r.bs AS VARCHAR), '') AS brainstem,
  coalesce(CAST(r.sc AS VARCHAR), '') AS spinal_cord,
  coalesce(CAST(r.lts AS VARCHAR), '') AS long_tract_sensory,
  coalesce(CAST(r.unk AS VARCHAR), '') AS unknown_system_affected,
  coalesce(CAST(r.steroids AS VARCHAR), '') AS steroids_used,
  coalesce(CAST(r.fullyrecovered AS VARCHAR), '') AS fully_recovered,
  '8' AS patient_source_id,
  '8' AS source_id
FROM cohort_members c
JOIN relapses r ON r.subjectid = c.subjectid
LEFT JOIN subject_aliases a ON a.subjectid = c.subjectid AND a.alias_type = 'EPIC'
