"""keyflow: keyed event streams and changelog tables on Apache Spark.

Records are rows of ``(partition, offset, ts, key, value)`` exported from a
partitioned log.  Streams treat every record as an independent event; tables
treat the log as upserts where the highest log position wins and a null value
deletes the key.  Every operator is a plain DataFrame-to-DataFrame function
that Catalyst plans, so the same code runs on a laptop and on a cluster.

Sub-packages:

* ``keyflow.functions`` - column expressions (case mapping, trimming, UTF-16
  lengths, 32-bit wrapping, epoch milliseconds).
* ``keyflow.sources`` - readers and writers for exported topics, raw connector
  records and sink folders.
* ``keyflow.operators`` - stream and table operators: filters, mappers, taps,
  changelogs, snapshots, windowed and as-of joins, keyed reductions.
* ``keyflow.plans`` - the applications built from them, plus topic health
  reports.
* ``keyflow.streaming`` - the same applications under Structured Streaming.
* ``keyflow.jobs``, ``keyflow.streaming_jobs`` - ready-to-run batch and
  continuous jobs that take a folder of tables; ``python -m keyflow`` runs
  any of them from the command line.
* ``keyflow.compare`` - multiset comparison of a result with reference rows.
"""

__version__ = "0.1.0"
