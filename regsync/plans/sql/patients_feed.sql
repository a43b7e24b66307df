-- Patient feed: the flat left join of each cohort member to its EPIC, MRI, personal-data,
-- profile, relapse and MRN rows, grouped by the full EPIC term, counting relapse ids over
-- every combination and showing the least combination by subject id and rendered columns.
WITH combos AS (
  SELECT
    c.subjectid,
    e.alias_term1 AS term,
    r.attackid,
    struct_pack(
      subjectid := c.subjectid,
      first_name := coalesce(p.firstname, ''),
      last_name := coalesce(p.lastname, ''),
      middle_name := coalesce(p.middlename, ''),
      suffix := coalesce(p.suffix, ''),
      alt_last_name := coalesce(p.altlastname, ''),
      dob := coalesce(CAST(p.dob AS VARCHAR), ''),
      mri_ms_id := coalesce(m.alias_term1, ''),
      alcohol_weekly_frequency := coalesce(CAST(f.drinkfreq AS VARCHAR), ''),
      smoker_status := coalesce(f.smokerstatus, ''),
      cigarettes_per_day := coalesce(CAST(f.numcigs AS VARCHAR), ''),
      handedness := coalesce(f.handedness, ''),
      caffeine_daily_frequency := coalesce(CAST(f.caffeinefreq AS VARCHAR), ''),
      overweight := coalesce(CAST(f.overweight AS VARCHAR), ''),
      overweight_as_child := coalesce(CAST(f.owtchild AS VARCHAR), ''),
      overweight_as_teen := coalesce(CAST(f.owtteen AS VARCHAR), ''),
      overweight_as_young_adult := coalesce(CAST(f.owtyoungadult AS VARCHAR), ''),
      overweight_as_adult := coalesce(CAST(f.owtadult AS VARCHAR), ''),
      overweight_as_older_adult := coalesce(CAST(f.owtolder AS VARCHAR), ''),
      years_of_education := coalesce(CAST(f.yrseducation AS VARCHAR), ''),
      year_converted_rr_to_sp := coalesce(CAST(f.yrrrsp AS VARCHAR), ''),
      age_of_onset := coalesce(CAST(f.ageofonset AS VARCHAR), ''),
      year_of_onset := coalesce(CAST(f.onsetyear AS VARCHAR), ''),
      african_american := coalesce(CAST(f.aa_flag AS VARCHAR), ''),
      caucasian := coalesce(CAST(f.caucasian_flag AS VARCHAR), ''),
      hispanic := coalesce(CAST(f.hispanic_flag AS VARCHAR), ''),
      asian_pacific := coalesce(CAST(f.asianpacific_flag AS VARCHAR), ''),
      special_population := coalesce(CAST(f.specialpops_flag AS VARCHAR), ''),
      other_ethnicity := coalesce(CAST(f.other_flag AS VARCHAR), ''),
      birth_country := coalesce(p.birthcountry, ''),
      maternal_birth_country := coalesce(p.motherbirthcountry, ''),
      paternal_birth_country := coalesce(p.fatherbirthcountry, ''),
      family_history := coalesce(f.familyhxofms, ''),
      gender := coalesce(f.gender, ''),
      patient_identifier := coalesce(n.alias_term1, '')
    ) AS rep
  FROM cohort_members c
  LEFT JOIN subject_aliases e ON e.subjectid = c.subjectid AND e.alias_type = 'EPIC'
  LEFT JOIN subject_aliases m ON m.subjectid = c.subjectid AND m.alias_type = 'MRI'
  LEFT JOIN subject_phi p ON p.subjectid = c.subjectid
  LEFT JOIN subject_profile f ON f.subjectid = c.subjectid
  LEFT JOIN relapses r ON r.subjectid = c.subjectid
  LEFT JOIN subject_aliases n ON n.subjectid = c.subjectid AND n.alias_type = 'MRN'
),
grouped AS (
  SELECT term, CAST(count(attackid) AS BIGINT) AS relapse_count, min(rep) AS rep
  FROM combos GROUP BY term
)
SELECT DISTINCT
  right(term, 4) AS external_identifier,
  rep.first_name, rep.last_name, rep.middle_name, rep.suffix, rep.alt_last_name, rep.dob,
  rep.mri_ms_id, '8' AS source_id,
  rep.alcohol_weekly_frequency, rep.smoker_status, rep.cigarettes_per_day, rep.handedness,
  rep.caffeine_daily_frequency, rep.overweight, rep.overweight_as_child, rep.overweight_as_teen,
  rep.overweight_as_young_adult, rep.overweight_as_adult, rep.overweight_as_older_adult,
  rep.years_of_education, rep.year_converted_rr_to_sp, rep.age_of_onset, rep.year_of_onset,
  CAST(relapse_count AS VARCHAR) AS relapse_count_onset_to_year_5,
  rep.african_american, rep.caucasian, rep.hispanic, rep.asian_pacific, rep.special_population,
  rep.other_ethnicity, rep.birth_country, rep.maternal_birth_country, rep.paternal_birth_country,
  '' AS smoking_start_age, '' AS smoking_quit_age,
  rep.family_history, rep.gender, rep.patient_identifier
FROM grouped
