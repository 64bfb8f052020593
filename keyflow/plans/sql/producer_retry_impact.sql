-- Records written twice, and the output rows, changes and length that exist only because of them.
WITH r AS (
  SELECT 'a' AS topic, * FROM (SELECT DISTINCT * FROM input_a)
  UNION ALL SELECT 'b', * FROM (SELECT DISTINCT * FROM input_b)
  UNION ALL SELECT 'd', * FROM (SELECT DISTINCT * FROM input_d)
  UNION ALL SELECT 'e', * FROM (SELECT DISTINCT * FROM input_e)),
marked AS (
  SELECT *, row_number() OVER (PARTITION BY topic, partition, key, value, ts ORDER BY "offset") > 1 AS again
  FROM r WHERE key IS NOT NULL),
c AS (
  SELECT key, ts, value IS NOT NULL AND contains(value, '1') AS live FROM input_c WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key, ts ORDER BY "offset" DESC, partition DESC) = 1),
pairs AS (
  SELECT a.key, greatest(a.ts, b.ts) AS ts, a.again OR b.again AS again
  FROM marked a JOIN marked b ON a.key = b.key AND abs(epoch_us(a.ts) // 1000 - epoch_us(b.ts) // 1000) <= 3600000
  WHERE a.topic = 'a' AND b.topic = 'b' AND contains(a.value, '1') AND contains(b.value, '1')),
enriched AS (
  SELECT p.key, count(*) AS n FROM pairs p ASOF JOIN c ON p.key = c.key AND p.ts >= c.ts
  WHERE c.live AND p.again GROUP BY p.key),
repeats AS (
  SELECT key, count(*) AS repeats, count(*) FILTER (topic = 'd') AS extra_changes,
         CAST(coalesce(sum(coalesce(length(regexp_replace(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[\x{10000}-\x{10FFFF}]', 'xx', 'g')), 0)) FILTER (topic = 'e'), 0) AS BIGINT) AS extra_length
  FROM marked WHERE again GROUP BY key)
SELECT r.key, r.repeats, coalesce(e.n, 0) AS extra_enriched, r.extra_changes, r.extra_length
FROM repeats r LEFT JOIN enriched e ON r.key = e.key
