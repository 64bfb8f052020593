"""The applications under Structured Streaming.

Every continuous job is a ``readStream`` over exported topic files (or a Kafka
source projected with ``keyflow.sources.decode_wire``), the same operators as
in batch, and a checkpointed sink.  Restarting a query with the same
checkpoint resumes after the last committed micro-batch: file sinks commit
exactly once, and ``foreachBatch`` sinks overwrite one folder per batch id so a
replayed batch replaces itself.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """Reference SQL (DuckDB dialect) for the final result of the continuous
    job ``name``, over the exported tables registered under their names."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Continuous jobs that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
