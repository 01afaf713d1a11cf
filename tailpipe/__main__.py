"""Run one job from the command line.

    python -m tailpipe plans.vehicles.batch_rmse /data/fleet --out /data/out/batch_rmse
    python -m tailpipe streaming.jobs.stream_train /data/fleet --show 20

The job is named by its module path under ``tailpipe`` and function name;
it is called with ``(spark, data_dir)``.  With ``--out`` the result is
written as parquet, otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from tailpipe.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the job."""
    parser = argparse.ArgumentParser(prog="python -m tailpipe", description="Run one tailpipe job.")
    parser.add_argument("job", help="module.function under tailpipe, e.g. plans.vehicles.batch_rmse")
    parser.add_argument("data_dir", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--state", help="folder in which a streaming job or registry keeps its state, to continue it later")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    if not module_name:
        parser.error("job must be module.function")
    func = getattr(importlib.import_module(f"tailpipe.{module_name}"), func_name)
    spark = build_session(args.master, app_name=f"tailpipe {args.job}")
    result = func(spark, args.data_dir, **({"state_dir": args.state} if args.state else {}))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
