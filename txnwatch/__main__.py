"""Run one job over a folder of input tables and write its result as Parquet.

    python -m txnwatch <job> <input folder> <output folder> [--master local[8]]
    python -m txnwatch --list
"""

from __future__ import annotations

import argparse
import sys

from txnwatch.plans import history, profiles, risk, serving, topics, transactions
from txnwatch.streaming import entry as streams

MODULES = [history, risk, transactions, profiles, serving, topics, streams]


def jobs() -> dict:
    """Every job of the plan and streaming modules, by name."""
    found = {}
    for m in MODULES:
        for name in dir(m):
            fn = getattr(m, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", None) == m.__name__ \
                    and fn.__code__.co_varnames[:2] == ("spark", "base_dir"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="txnwatch", description=__doc__.splitlines()[0])
    p.add_argument("job", nargs="?")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--master", default=None)
    p.add_argument("--list", action="store_true", help="list the jobs and exit")
    if argv is None:
        argv = sys.argv[1:]
    if "--list" in argv:
        for name in sorted(jobs()):
            print(name)
        return 0
    args = p.parse_args(argv)
    registry = jobs()
    if args.job not in registry:
        p.error(f"unknown job {args.job!r}; see --list")
    from txnwatch.session import build_session

    spark = build_session(args.master)
    # An existing output folder is an error, never replaced.
    registry[args.job](spark, args.input).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
