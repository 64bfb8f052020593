-- Per output topic and partition, how far published event times trail their inputs.
WITH a AS (SELECT DISTINCT * FROM input_a), b AS (SELECT DISTINCT * FROM input_b), c AS (SELECT DISTINCT * FROM input_c),
d AS (SELECT DISTINCT * FROM input_d), e AS (SELECT DISTINCT * FROM input_e),
records AS (
  SELECT 'a' AS t, partition, "offset", ts, key, value FROM a UNION ALL SELECT 'b', partition, "offset", ts, key, value FROM b
  UNION ALL SELECT 'c', partition, "offset", ts, key, value FROM c UNION ALL SELECT 'd', partition, "offset", ts, key, value FROM d
  UNION ALL SELECT 'e', partition, "offset", ts, key, value FROM e),
seen AS (
  SELECT *, epoch_us(ts) // 1000 AS ms,
    max(epoch_us(ts) // 1000) OVER (PARTITION BY t, partition ORDER BY "offset") AS progress
  FROM records),
pairs AS (
  SELECT a.partition, a.key, greatest(a.ms, b.ms) AS ts_ms, greatest(a.progress, b.progress) AS progress
  FROM seen a JOIN seen b ON a.t = 'a' AND b.t = 'b' AND a.key = b.key AND abs(a.ms - b.ms) <= 3600000
  WHERE contains(a.value, '1') AND contains(b.value, '1')),
found AS (
  SELECT p.partition, p.ts_ms, p.progress,
    (SELECT arg_max_null(struct_pack(v := c.value, p := c.progress), struct_pack(ms := c.ms, o := c."offset", n := c.partition))
     FROM seen c WHERE c.t = 'c' AND c.key = p.key AND c.ms <= p.ts_ms) AS version
  FROM pairs p),
published AS (
  SELECT 'output-a' AS topic, partition, greatest(progress, version.p) - ts_ms AS lag FROM found WHERE contains(version.v, '1')
  UNION ALL
  SELECT 'output-b', partition, progress - ms FROM seen WHERE t = 'd' AND key IS NOT NULL
  UNION ALL
  SELECT 'output-c', partition, progress - max(ms) OVER (PARTITION BY key ORDER BY "offset", partition) FROM seen WHERE t = 'e' AND key IS NOT NULL)
SELECT topic, partition, count(*) AS records, quantile_disc(greatest(lag, 0), 0.99) AS p99_lag_ms, max(greatest(lag, 0)) AS max_lag_ms
FROM published GROUP BY topic, partition
