"""Run one job from the command line.

    spark-submit --py-files ludoscope.zip ludoscope/__main__.py <job> <source_dir> [--out PATH]
    python -m ludoscope top_year_for_genre /data/raw --arg genre=rpg --show 20

The result is written as Parquet to ``--out`` (a folder that must not exist yet) or printed.
Job arguments such as ``genre``, ``year``, ``user_id`` or ``out_dir`` are passed
with ``--arg name=value``.
"""

from __future__ import annotations

import argparse
import inspect

from ludoscope import jobs
from ludoscope.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "source_dir"])


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="ludoscope", description="Run one ludoscope job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir", help="folder holding the raw <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is absent")
    parser.add_argument("--arg", action="append", default=[], help="job argument as name=value")
    args = parser.parse_args(argv)
    fn = getattr(jobs, args.job)
    params = inspect.signature(fn).parameters
    kwargs = {}
    for item in args.arg:
        name, _, value = item.partition("=")
        if name not in params:
            parser.error(f"{args.job} takes no argument {name!r}")
        kwargs[name] = int(value) if name.endswith("year") else value
    spark = build_session()
    df = fn(spark, args.source_dir, **kwargs)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
