-- Records, null values and first/last time per topic and key.
WITH r AS (SELECT 'input-a' AS topic, * FROM (SELECT DISTINCT * FROM input_a)
  UNION ALL SELECT 'input-b', * FROM (SELECT DISTINCT * FROM input_b)
  UNION ALL SELECT 'input-c', * FROM (SELECT DISTINCT * FROM input_c)
  UNION ALL SELECT 'input-d', * FROM (SELECT DISTINCT * FROM input_d)
  UNION ALL SELECT 'input-e', * FROM (SELECT DISTINCT * FROM input_e))
SELECT topic, key, count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS null_values,
       min(epoch_us(ts) // 1000) AS first_ts_ms, max(epoch_us(ts) // 1000) AS last_ts_ms
FROM r WHERE key IS NOT NULL GROUP BY topic, key
