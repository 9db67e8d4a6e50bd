"""Command line: run one job over a data folder and print or save its result.

    python -m spamsift <job> <data_dir> [--master local[8]] [--out PATH] [--show N] [--set NAME=VALUE ...]

``<job>`` is the name of a job function in ``spamsift.plans`` (for example
``batch_status`` or ``stream_refit_logistic_scores``).  With ``--out`` the result
is written as Parquet; otherwise the first rows are shown.  ``--set`` gives the job's own parameters, for
example ``--set model=sgd --set output=/data/refit --set checkpoint=/data/progress --set max_files=10``.
"""

from __future__ import annotations

import argparse
import sys

from spamsift.plans import corpus, feed, incremental, logs, profile, refit, saved, selection, streams, text
from spamsift.session import build_session

MODULES = (feed, text, profile, saved, logs, corpus, selection, refit, streams, incremental)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="spamsift", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--master", default=None)
    parser.add_argument("--out", default=None)
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    settings = dict(pair.split("=", 1) for pair in args.set)
    settings = {name: int(value) if value.isdecimal() else value for name, value in settings.items()}
    result = find_job(args.job)(spark, args.data_dir, **settings)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main(sys.argv[1:])
