-- Pairs and flagship output rows of every A and B record, with the stage that lost it.
WITH a AS (SELECT DISTINCT partition, "offset", key, upper(replace(replace(replace(replace(replace(replace(replace(replace(value, 'ß', 'ss'), 'ﬀ', 'ff'), 'ﬁ', 'fi'), 'ﬂ', 'fl'), 'ﬃ', 'ffi'), 'ﬄ', 'ffl'), 'ﬅ', 'st'), 'ﬆ', 'st')) AS value, epoch_us(ts) // 1000 AS t FROM input_a
           WHERE key IS NOT NULL AND value IS NOT NULL AND contains(value, '1')),
     b AS (SELECT DISTINCT partition, "offset", key, upper(replace(replace(replace(replace(replace(replace(replace(replace(value, 'ß', 'ss'), 'ﬀ', 'ff'), 'ﬁ', 'fi'), 'ﬂ', 'fl'), 'ﬃ', 'ffi'), 'ﬄ', 'ffl'), 'ﬅ', 'st'), 'ﬆ', 'st')) AS value, epoch_us(ts) // 1000 AS t FROM input_b
           WHERE key IS NOT NULL AND value IS NOT NULL AND contains(value, '1')),
     pairs AS (
       SELECT a.partition AS a_partition, a."offset" AS a_offset, b.partition AS b_partition,
              b."offset" AS b_offset, a.key, a.value || b.value AS value, greatest(a.t, b.t) AS ts_ms
       FROM a JOIN b ON a.key = b.key AND abs(a.t - b.t) <= 3600000),
     c_versions AS (
       SELECT key, CASE WHEN value IS NOT NULL AND contains(value, '1') THEN upper(replace(replace(replace(replace(replace(replace(replace(replace(value, 'ß', 'ss'), 'ﬀ', 'ff'), 'ﬁ', 'fi'), 'ﬂ', 'fl'), 'ﬃ', 'ffi'), 'ﬄ', 'ffl'), 'ﬅ', 'st'), 'ﬆ', 'st')) END AS value,
              epoch_us(ts) // 1000 AS t
       FROM input_c WHERE key IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY key, ts ORDER BY "offset" DESC, partition DESC) = 1),
     found AS (
       SELECT p.*, c.value AS c_value FROM pairs p ASOF LEFT JOIN c_versions c ON p.key = c.key AND p.ts_ms >= c.t),
     used AS (
       SELECT topic, partition, "offset", count(*) AS pairs, count(c_value) AS outputs
       FROM (SELECT 'input-a' AS topic, a_partition AS partition, a_offset AS "offset", c_value FROM found
             UNION ALL SELECT 'input-b', b_partition, b_offset, c_value FROM found)
       GROUP BY ALL),
     records AS (SELECT DISTINCT 'input-a' AS topic, * FROM input_a UNION ALL SELECT DISTINCT 'input-b', * FROM input_b)
SELECT topic, partition, "offset", key, coalesce(pairs, 0) AS pairs, coalesce(outputs, 0) AS outputs,
       CASE WHEN value IS NULL OR NOT contains(value, '1') THEN 'filtered' WHEN key IS NULL THEN 'null key'
            WHEN pairs IS NULL THEN 'unpaired' WHEN outputs = 0 THEN 'not enriched' ELSE 'published' END AS outcome
FROM records LEFT JOIN used USING (topic, partition, "offset")
