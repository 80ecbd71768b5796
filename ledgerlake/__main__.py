"""Command line: ``python -m ledgerlake JOB DATA_DIR [--show N] [--out PATH]``.

Runs one job over the tables in DATA_DIR (``<name>.parquet`` each) and shows
its result, or writes it as Parquet with ``--out``. ``python -m ledgerlake
--list`` lists the jobs. Jobs that refresh tables also take ``--as-of`` (the refresh
date, today by default), ``--work-dir`` (the standing area that runs share) and
``--csv-root`` (the folder of daily CSV drops to read instead of tables).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from ledgerlake.plans import gold, history, ml, monitoring, pipeline, reports, scores, silver, standing, streams

MODULES = (pipeline, standing, silver, gold, reports, history, scores, monitoring, ml, streams)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_optional = all(p.default is not p.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and rest_optional:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlake")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--as-of", default=dt.date.today().isoformat())
    parser.add_argument("--work-dir")
    parser.add_argument("--csv-root")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"ledgerlake-{args.job}").getOrCreate()
    job = available[args.job]
    takes = inspect.signature(job).parameters
    given = {"as_of": args.as_of, "work_dir": args.work_dir, "csv_root": args.csv_root}
    for name in ("work_dir", "csv_root"):
        if given[name] and name not in takes:
            parser.error(f"{args.job} takes no --{name.replace('_', '-')}")
    result = job(spark, args.data_dir, **{k: v for k, v in given.items() if k in takes and v})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
