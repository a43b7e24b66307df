-- Each partner patient's last delivered line, handedness U blanked and genetics as numbers.
WITH keyed AS (
  SELECT DISTINCT * FROM partner_subject_feed
  WHERE external_identifier IS NOT NULL AND trim(external_identifier) <> ''
), last AS (
  SELECT *, row_number() OVER (PARTITION BY source_id, external_identifier ORDER BY file_name DESC, line_no DESC) AS rn
  FROM keyed
)
SELECT source_id, external_identifier, first_name, last_name, dob, gender,
  CASE WHEN handedness = 'U' THEN '' ELSE handedness END AS handedness,
  coalesce(TRY_CAST(regexp_extract(gb_of_c_stat3, '^\s*([+-]?(?:\d+(?:\.\d+)?|\.\d+)(?:[eE][+-]?\d+)?)', 1) AS DOUBLE), 0.0) AS gb_of_c_stat3,
  coalesce(TRY_CAST(regexp_extract(gb_of_c_cd40, '^\s*([+-]?(?:\d+(?:\.\d+)?|\.\d+)(?:[eE][+-]?\d+)?)', 1) AS DOUBLE), 0.0) AS gb_of_c_cd40,
  coalesce(TRY_CAST(regexp_extract(gb_of_a_eps15l1, '^\s*([+-]?(?:\d+(?:\.\d+)?|\.\d+)(?:[eE][+-]?\d+)?)', 1) AS DOUBLE), 0.0) AS gb_of_a_eps15l1,
  mri_ms_id, file_name, line_no
FROM last WHERE rn = 1
