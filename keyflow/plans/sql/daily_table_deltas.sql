-- Keys of tables C and D whose value at the end of a UTC day differs from the day before.
WITH r AS (
  SELECT 'input-c' AS topic, * FROM input_c UNION ALL SELECT 'input-d', * FROM input_d),
ends AS (
  SELECT topic, key, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, value AS new_value FROM r WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY topic, key, day ORDER BY ts DESC, "offset" DESC, partition DESC) = 1),
steps AS (
  SELECT *, lag(new_value) OVER (PARTITION BY topic, key ORDER BY day) AS old_value FROM ends)
SELECT topic, day, key,
       CASE WHEN old_value IS NULL THEN 'insert' WHEN new_value IS NULL THEN 'delete' ELSE 'update' END AS change,
       old_value, new_value
FROM steps WHERE old_value IS DISTINCT FROM new_value
