-- A, B and E events with their key's C value, D value and E length total as of their time.
WITH events AS (
  SELECT 'input-a' AS topic, * FROM (SELECT DISTINCT * FROM input_a)
  UNION ALL SELECT 'input-b', * FROM (SELECT DISTINCT * FROM input_b)
  UNION ALL SELECT 'input-e', * FROM (SELECT DISTINCT * FROM input_e)),
c AS (SELECT key, ts, value FROM input_c WHERE key IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY key, ts ORDER BY "offset" DESC, partition DESC) = 1),
d AS (SELECT key, ts, value FROM input_d WHERE key IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY key, ts ORDER BY "offset" DESC, partition DESC) = 1),
lengths AS (
  SELECT key, ts, sum(coalesce(length(regexp_replace(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[\x{10000}-\x{10FFFF}]', 'xx', 'g')), 0)) AS n
  FROM (SELECT DISTINCT * FROM input_e) WHERE key IS NOT NULL GROUP BY key, ts),
totals AS (SELECT key, ts, sum(n) OVER (PARTITION BY key ORDER BY ts) AS total FROM lengths)
SELECT e.topic, e.partition, e."offset", e.key, e.value, epoch_us(e.ts) // 1000 AS ts_ms,
       c.value AS c_value, d.value AS d_value,
       CAST((t.total + 2147483648) % 4294967296 - 2147483648 AS INTEGER) AS e_total
FROM events e
ASOF LEFT JOIN c ON e.key = c.key AND e.ts >= c.ts
ASOF LEFT JOIN d ON e.key = d.key AND e.ts >= d.ts
ASOF LEFT JOIN totals t ON e.key = t.key AND e.ts >= t.ts
