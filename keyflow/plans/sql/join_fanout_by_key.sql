-- Pairs per key of the one-hour windowed join of A and B.
WITH a AS (SELECT DISTINCT partition, "offset", key, epoch_us(ts) // 1000 AS t FROM input_a
           WHERE key IS NOT NULL AND value IS NOT NULL),
     b AS (SELECT DISTINCT partition, "offset", key, epoch_us(ts) // 1000 AS t FROM input_b
           WHERE key IS NOT NULL AND value IS NOT NULL),
     p AS (SELECT a.key, count(*) AS pairs FROM a JOIN b ON a.key = b.key AND abs(a.t - b.t) <= 3600000
           GROUP BY a.key),
     ac AS (SELECT key, count(*) AS a_records FROM a GROUP BY key),
     bc AS (SELECT key, count(*) AS b_records FROM b GROUP BY key)
SELECT p.key, a_records, b_records, pairs FROM p JOIN ac USING (key) JOIN bc USING (key)
