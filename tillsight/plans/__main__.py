"""Run one job from the command line.

    python -m tillsight.plans <job> <root> [--out PATH] [--param name=value ...]
    spark-submit --py-files tillsight.zip tillsight/plans/__main__.py <job> <root> ...

The result is written as Parquet to ``--out`` when given, otherwise its first
rows are shown. Parameters are passed to the job as keyword arguments; dates
are ISO strings, numbers are parsed, ``none`` means unset.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tillsight.plans import jobs


def _value(text: str):
    if text.lower() == "none":
        return None
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def available() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "as_of_date"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillsight.plans", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=available())
    parser.add_argument("root", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"tillsight-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.root, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
