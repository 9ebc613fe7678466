"""Run one job and write its result: ``python -m quarry <module.job> <tables> <out> [--format parquet]``.

``<module.job>`` names a function in ``quarry.plans`` such as
``exams.school_method_mastery``; ``<tables>`` is the folder holding the
input tables; ``<out>`` must not exist yet.  Use ``--list`` to see the jobs.
Under ``spark-submit`` the session comes from the submit settings.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

from pyspark.sql import DataFrame, SparkSession

import quarry.plans


def jobs() -> dict[str, object]:
    """Every public ``(spark, root)`` function of the ``quarry.plans`` modules."""
    found = {}
    for info in pkgutil.iter_modules(quarry.plans.__path__):
        mod = importlib.import_module(f"quarry.plans.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is p.empty and p.kind is not p.KEYWORD_ONLY]
            returns = inspect.signature(fn).return_annotation
            if [p.name for p in params[:2]] == ["spark", "root"] and len(required) == 2 and returns in ("DataFrame", DataFrame):
                found[f"{info.name}.{name}"] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarry", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "orc"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.tables or not args.out:
        parser.error(f"give a job from --list, the tables folder and an output folder (got {args.job!r})")
    spark = SparkSession.builder.appName(f"quarry {args.job}").getOrCreate()
    registry[args.job](spark, args.tables).write.mode("errorifexists").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
