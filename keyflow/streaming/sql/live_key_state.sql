-- Current C and D values and the E length total of every key that has one of them.
WITH c AS (SELECT key, value AS c_value FROM input_c WHERE key IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, partition DESC) = 1),
     d AS (SELECT key, value AS d_value FROM input_d WHERE key IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, partition DESC) = 1),
     e AS (SELECT key, CAST((sum(coalesce(length(regexp_replace(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[\x{10000}-\x{10FFFF}]', 'xx', 'g')), 0)) + 2147483648) % 4294967296 - 2147483648 AS INTEGER) AS e_total
           FROM (SELECT DISTINCT * FROM input_e) WHERE key IS NOT NULL GROUP BY key)
SELECT key, c_value, d_value, e_total FROM c FULL JOIN d USING (key) FULL JOIN e USING (key)
WHERE c_value IS NOT NULL OR d_value IS NOT NULL OR e_total IS NOT NULL
