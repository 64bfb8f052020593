"""Run one keyflow job from the command line.

    spark-submit --py-files keyflow.zip keyflow/__main__.py correlate_and_enrich /data/export --output /data/out/a
    python -m keyflow hot_keys /data/export --show 50
    python -m keyflow table_snapshot_as_of /data/export --param as_of_ms=1710460800000

The job's result is written as Parquet to ``--output`` (overwriting it) or
shown on the console.  The session comes from ``spark-submit`` or the
environment; ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keyflow import jobs, streaming_jobs

def jobs_of(module) -> dict[str, Callable[..., DataFrame]]:
    """The jobs of a module: its functions of a session and a folder of tables
    that return a DataFrame and need nothing else."""
    found = {}
    for name, fn in vars(module).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
            continue
        signature = inspect.signature(fn)
        needed = [p.name for p in signature.parameters.values() if p.default is p.empty]
        if needed == ["spark", "tables_dir"] and signature.return_annotation == "DataFrame":
            found[name] = fn
    return found


JOBS = jobs_of(jobs) | jobs_of(streaming_jobs)


def job(name: str) -> Callable[..., DataFrame]:
    """The job function called ``name``."""
    if name not in JOBS:
        raise SystemExit(f"unknown job {name!r}; choose one of: {', '.join(JOBS)}")
    return JOBS[name]


def parameter(text: str) -> tuple[str, str]:
    """``name=value`` from the command line."""
    name, sep, value = text.partition("=")
    if not sep or not name:
        raise argparse.ArgumentTypeError(f"expected name=value, got {text!r}")
    return name, value


def typed_parameters(fn, params: list[tuple[str, str]]) -> dict[str, object]:
    """Convert each value to the type of the job parameter's default."""
    signature = inspect.signature(fn)
    typed: dict[str, object] = {}
    for name, value in params:
        if name not in signature.parameters:
            raise SystemExit(f"{fn.__name__} has no parameter {name!r}")
        default = signature.parameters[name].default
        if isinstance(default, bool):
            typed[name] = value.lower() in ("1", "true", "yes")
        elif isinstance(default, int):
            typed[name] = int(value)
        else:
            typed[name] = value
    return typed


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="keyflow", description="Run a keyflow job over exported tables.")
    parser.add_argument("job", help="job name, for example correlate_and_enrich")
    parser.add_argument("tables_dir", help="folder holding input_a.parquet ... input_e.parquet, wire_log.parquet")
    parser.add_argument("--output", help="write the result here as Parquet (overwrites)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no --output is given")
    parser.add_argument(
        "--param", type=parameter, action="append", default=[],
        help="job parameter as name=value, e.g. as_of_ms=1710460800000 or needle=1 or drain=false",
    )
    args = parser.parse_args(argv)

    fn = job(args.job)
    params = typed_parameters(fn, args.param)
    spark = SparkSession.builder.appName(f"keyflow-{args.job}").getOrCreate()
    result = fn(spark, args.tables_dir, **params)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
