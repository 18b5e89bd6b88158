"""Run one job from the command line.

    spark-submit -m starmart <job> <source_dir> [--set NAME=VALUE] [--out PATH] [--show N]
    python -m starmart votes_by_rating_star /data/film-sources --show 20
    python -m starmart top_actors_star /data/film-sources --set genre=Drama --set n=5

``job`` is any job of ``starmart.plans`` (``warehouse_load`` loads the star schema).
With ``--out`` the result is written as Parquet to PATH; otherwise its first rows
are printed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from starmart.plans import audits, io, reports

_MODULES = (reports, audits, io)
_ALIASES = {"warehouse_load": "warehouse_load_job"}


def find_job(name: str):
    name = _ALIASES.get(name, name)
    for module in _MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def parameter(text: str) -> tuple[str, str | int]:
    """A ``NAME=VALUE`` argument; whole numbers become integers."""
    name, found, value = text.partition("=")
    if not found:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, int(value) if value.isdecimal() else value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("source_dir", help="folder holding one <table>.parquet per source table")
    parser.add_argument("--set", type=parameter, action="append", default=[], metavar="NAME=VALUE",
                        help="a parameter of the job, such as genre, country or n")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"starmart-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.source_dir, **dict(args.set))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
