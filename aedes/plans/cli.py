"""Command line: run one job over a folder of input tables and write or show its result.

    python -m aedes.plans.cli recommend_hospitals /data/tables --out /data/out/recs
    python -m aedes.plans.cli flatten_forecast /data/tables --show 20

Inside ``spark-submit`` the session comes from the cluster; run directly, a
local session is started.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from aedes.plans import jobs, refresh
from aedes.session import local_session
from aedes.streaming import answers, streams


def find_job(name: str):
    for module in (jobs, refresh, streams, answers):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("job")
    ap.add_argument("base_dir", help="folder holding <table>.parquet inputs")
    ap.add_argument("--out", help="write the result here as Parquet")
    ap.add_argument("--show", type=int, default=0, help="print this many rows")
    ap.add_argument("--local", action="store_true", help="start a local session")
    args = ap.parse_args(argv)
    spark = local_session() if args.local else (SparkSession.getActiveSession() or local_session())
    df = find_job(args.job)(spark, args.base_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
