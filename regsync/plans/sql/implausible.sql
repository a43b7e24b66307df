-- Measurements outside their scales: EDSS range and half steps, walk and peg limits, MSSS range.
SELECT DISTINCT 'visit_tests' AS source, visitid, 'actualedss' AS measure, CAST(actualedss AS VARCHAR) AS value
FROM visit_tests WHERE actualedss < 0 OR actualedss > 10 OR (actualedss * 2) % 1 <> 0
UNION SELECT 'visit_tests', visitid, 'walk_trial1', CAST(walk_trial1 AS VARCHAR) FROM visit_tests
WHERE walk_trial1 > 180.0 OR walk_trial1 < 1.0
UNION SELECT 'visit_tests', visitid, 'walk_trial2', CAST(walk_trial2 AS VARCHAR) FROM visit_tests
WHERE walk_trial2 > 180.0 OR walk_trial2 < 1.0
UNION SELECT 'peg_tests', visitid, 'trial1', CAST(trial1 AS VARCHAR) FROM peg_tests WHERE trial1 > 300.0 OR trial1 < 1.0
UNION SELECT 'peg_tests', visitid, 'trial2', CAST(trial2 AS VARCHAR) FROM peg_tests WHERE trial2 > 300.0 OR trial2 < 1.0
UNION SELECT 'clinic_visits', visitid, 'msss', CAST(msss AS VARCHAR) FROM clinic_visits WHERE msss < 0 OR msss > 10
