-- Keys equal to another key but for outer white space and leading zeros, and the A-B pairs they miss.
WITH r AS (SELECT DISTINCT 'a' AS topic, * FROM input_a UNION ALL SELECT DISTINCT 'b', * FROM input_b
           UNION ALL SELECT DISTINCT 'c', * FROM input_c UNION ALL SELECT DISTINCT 'd', * FROM input_d
           UNION ALL SELECT DISTINCT 'e', * FROM input_e),
     k AS (SELECT key, count(*) AS records,
                  regexp_replace(regexp_replace(key, '\A[\x{9}-\x{D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '\A0+([0-9])', '\1') AS base_key
           FROM r WHERE key IS NOT NULL GROUP BY key),
     v AS (SELECT * FROM k QUALIFY count(*) OVER (PARTITION BY base_key) > 1),
     e AS (SELECT topic, v.key, base_key, epoch_us(ts) // 1000 AS t FROM r JOIN v USING (key) WHERE value IS NOT NULL),
     p AS (SELECT a.key AS a_key, b.key AS b_key FROM e a JOIN e b USING (base_key)
           WHERE a.topic = 'a' AND b.topic = 'b' AND a.key <> b.key AND abs(a.t - b.t) <= 3600000),
     m AS (SELECT key, count(*) AS n FROM (SELECT a_key AS key FROM p UNION ALL SELECT b_key FROM p) GROUP BY key)
SELECT key, base_key, records, coalesce(n, 0) AS missed_pairs FROM v LEFT JOIN m USING (key)
