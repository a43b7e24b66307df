-- Per screening lab, visits with a lab panel and visits reporting a non-blank result.
WITH cells AS (
  UNPIVOT lab_panels ON b12, vitamind, htlvorhiv, sedrateorcrp, rf, ana, dsdna, ssaorssb, vdrl, ace,
    chestxray, borrelia, vlcfa, lactateorpyruvate, upscreen, cbc INTO NAME lab VALUE result
), labs AS (
  SELECT * FROM (VALUES ('b12'), ('vitamind'), ('htlvorhiv'), ('sedrateorcrp'), ('rf'), ('ana'), ('dsdna'),
    ('ssaorssb'), ('vdrl'), ('ace'), ('chestxray'), ('borrelia'), ('vlcfa'), ('lactateorpyruvate'),
    ('upscreen'), ('cbc')) AS t(lab)
), total AS (SELECT count(DISTINCT visitid) AS visits FROM lab_panels)
SELECT labs.lab, CAST(total.visits AS BIGINT) AS visits,
  CAST(count(DISTINCT cells.visitid) FILTER (WHERE regexp_replace(cells.result, '^\s+|\s+$', '', 'g') <> '') AS BIGINT) AS reported,
  count(DISTINCT cells.visitid) FILTER (WHERE regexp_replace(cells.result, '^\s+|\s+$', '', 'g') <> '') / total.visits AS share
FROM labs CROSS JOIN total LEFT JOIN cells ON cells.lab = labs.lab
GROUP BY labs.lab, total.visits
