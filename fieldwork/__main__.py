"""Run one job from the command line.

    python -m fieldwork JOB DATA_DIR [--out PATH] [--format parquet|csv|show]

JOB is a function name from fieldwork.plans (for example handshake_contact_counts,
purchase_report_chain, churn_model_comparison). The result is written to PATH (Parquet by
default) or shown. Submit with spark-submit on a cluster; the session comes from it.
"""

from __future__ import annotations

import argparse
import importlib

from fieldwork.session import build_session

MODULES = ["proximity", "purchases", "visits", "churn", "text", "export", "generate"]


def find_job(name: str):
    for m in MODULES:
        mod = importlib.import_module(f"fieldwork.plans.{m}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main() -> None:
    ap = argparse.ArgumentParser(prog="fieldwork", description=__doc__.splitlines()[0])
    ap.add_argument("job")
    ap.add_argument("data_dir")
    ap.add_argument("--out")
    ap.add_argument("--format", default="parquet", choices=["parquet", "csv", "show"])
    args = ap.parse_args()
    spark = build_session()
    result = find_job(args.job)(spark, args.data_dir)
    if args.format == "show" or not args.out:
        result.show(50, truncate=False)
    elif args.format == "csv":
        result.write.mode("overwrite").option("header", "true").csv(args.out)
    else:
        result.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
