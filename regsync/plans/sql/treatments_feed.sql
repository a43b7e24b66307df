-- Treatment feed: every episode with its type and the EPIC suffix, distinct text rows.
SELECT DISTINCT
  coalesce(CAST(t.treatmentid AS VARCHAR), '') AS external_identifier,
  coalesce(t.enddate, '') AS end_date,
  coalesce(ty.treatmenttype, '') AS name,
  coalesce(t.startdate, '') AS start_date,
  coalesce(ty.class, '') AS category,
  coalesce(t.dosage, '') AS dosage,
  '8' AS patient_source_id,
  right(a.alias_term1, 4) AS patient_external_identifier,
  '8' AS source_id,
  coalesce(CAST(t.stoppedefficacy AS VARCHAR), '') AS treatment_stopped_due_to_efficacy
FROM treatment_episodes t
LEFT JOIN treatment_types ty ON ty.treatmenttypeid = t.treatmenttypeid
LEFT JOIN subject_aliases a ON a.subjectid = t.subjectid AND a.alias_type = 'EPIC'
