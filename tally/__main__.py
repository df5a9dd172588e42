"""Run a named job and show or save its result.

    python -m tally text.corpus_top_terms /data/tables
    spark-submit --py-files tally.zip tally/__main__.py readings.key_frequencies /data/tables --out /data/results/keys

The job is ``<module>.<function>`` of ``tally.plans``, any function taking
the session and a folder.  With ``--out`` the result is written as parquet
(replacing what is there); otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import sys


def resolve(job: str):
    module, _, function = job.rpartition(".")
    if not module:
        raise SystemExit(f"job must be <module>.<function> of tally.plans, not {job!r}")
    return getattr(importlib.import_module(f"tally.plans.{module}"), function)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tally", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> of tally.plans, e.g. text.corpus_top_terms")
    parser.add_argument("folder", help="folder the job reads")
    parser.add_argument("--out", help="write the result as parquet here")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tally {args.job}").getOrCreate()
    result = resolve(args.job)(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
