-- Partner identifiers and genetics values read leniently: the leading number, else zero.
SELECT DISTINCT file_name, line_no,
  coalesce(TRY_CAST(replace(regexp_extract(source_id, '^\s*([+-]?\d+(?:_\d+)*)', 1), '_', '') AS BIGINT), 0) AS source_id_int,
  coalesce(TRY_CAST(replace(regexp_extract(external_identifier, '^\s*([+-]?\d+(?:_\d+)*)', 1), '_', '') AS BIGINT), 0) AS external_identifier_int,
  coalesce(TRY_CAST(regexp_extract(gb_of_c_stat3, '^\s*([+-]?(?:\d+(?:\.\d+)?|\.\d+)(?:[eE][+-]?\d+)?)', 1) AS DOUBLE), 0.0) AS gb_of_c_stat3,
  coalesce(TRY_CAST(regexp_extract(gb_of_c_cd40, '^\s*([+-]?(?:\d+(?:\.\d+)?|\.\d+)(?:[eE][+-]?\d+)?)', 1) AS DOUBLE), 0.0) AS gb_of_c_cd40,
  coalesce(TRY_CAST(regexp_extract(gb_of_a_eps15l1, '^\s*([+-]?(?:\d+(?:\.\d+)?|\.\d+)(?:[eE][+-]?\d+)?)', 1) AS DOUBLE), 0.0) AS gb_of_a_eps15l1
FROM partner_subject_feed
