-- Ten keys with the most records per input topic, with their share.
WITH r AS (SELECT 'input-a' AS topic, * FROM (SELECT DISTINCT * FROM input_a)
  UNION ALL SELECT 'input-b', * FROM (SELECT DISTINCT * FROM input_b)
  UNION ALL SELECT 'input-c', * FROM (SELECT DISTINCT * FROM input_c)
  UNION ALL SELECT 'input-d', * FROM (SELECT DISTINCT * FROM input_d)
  UNION ALL SELECT 'input-e', * FROM (SELECT DISTINCT * FROM input_e)),
     tot AS (SELECT topic, count(*) AS total FROM r GROUP BY topic),
     c AS (SELECT topic, key, count(*) AS records FROM r WHERE key IS NOT NULL GROUP BY topic, key),
     k AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key ASC) AS rk FROM c)
SELECT k.topic, CAST(rk AS INTEGER) AS rank, key, records, records / total AS share
FROM k JOIN tot USING (topic) WHERE rk <= 10
