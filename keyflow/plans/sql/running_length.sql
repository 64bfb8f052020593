-- Running trimmed-length total per key in log order, wrapped to 32 bits.
WITH e AS (
  SELECT partition, "offset", key, epoch_us(ts) // 1000 AS t, coalesce(length(regexp_replace(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[\x{10000}-\x{10FFFF}]', 'xx', 'g')), 0) AS n
  FROM (SELECT DISTINCT * FROM input_e) WHERE key IS NOT NULL)
SELECT partition, "offset", key,
       CAST((sum(n) OVER w + 2147483648) % 4294967296 - 2147483648 AS VARCHAR) AS value,
       max(t) OVER w AS ts_ms
FROM e
WINDOW w AS (PARTITION BY key ORDER BY "offset", partition ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
