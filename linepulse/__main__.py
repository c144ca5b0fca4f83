"""Run one job over a folder of tables and write its result as Parquet.

    spark-submit --py-files linepulse.zip linepulse/__main__.py order_kpis /data/mes /data/out/order_kpis
    python -m linepulse --list

A job is any public function of the ``linepulse.plans`` modules that takes
``(spark, root)``, and nothing else without a default, and returns a DataFrame. Under spark-submit the submitted
session (its master, memory and ``spark.checkpoint.dir``) is used as it is.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

PLAN_MODULES = ("orders", "master_data", "features", "scheduling", "training", "integration", "snapshots",
                "reports", "publishing")


def jobs() -> dict[str, callable]:
    """Every (spark, root) -> DataFrame job of the plan modules, by name."""
    found = {}
    for mod_name in PLAN_MODULES:
        mod = importlib.import_module(f"linepulse.plans.{mod_name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "root"] and all(p.default is not p.empty for p in params[2:]):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="linepulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("out", nargs="?", help="output folder for the result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--mode", default="errorifexists", help="write mode (overwrite, append, ...)")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name, fn in available.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}\t{doc[0] if doc else ''}")
        return 0
    if not (args.job and args.tables and args.out):
        parser.error("job, tables and out are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job}; see --list")
    from linepulse.session import submitted_session

    spark = submitted_session(f"linepulse-{args.job}")
    available[args.job](spark, args.tables).write.mode(args.mode).parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
