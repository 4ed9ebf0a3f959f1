"""Run one job from the command line.

    python -m cohortkit <job> <root> [--out FOLDER] [--show N]

``root`` is the folder holding the source tables.  With ``--out`` the result
is written there as Parquet; otherwise the first ``--show`` rows are printed.
``python -m cohortkit --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cohortkit.session import build_session

JOB_MODULES = ("cohortkit.plans.patients", "cohortkit.plans.history", "cohortkit.plans.linkage",
               "cohortkit.plans.encounters", "cohortkit.plans.fhir", "cohortkit.plans.observations",
               "cohortkit.plans.blocks", "cohortkit.plans.claims", "cohortkit.plans.hospital",
               "cohortkit.plans.vitals", "cohortkit.plans.timeline", "cohortkit.streaming.observations",
               "cohortkit.streaming.encounters", "cohortkit.streaming.bundles",
               "cohortkit.streaming.vitals")


def jobs() -> dict:
    """Job name -> function of (spark, root); later modules win on a name."""
    import importlib
    found = {}
    for name in JOB_MODULES:
        module = importlib.import_module(name)
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != name:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[attr] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cohortkit")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.root:
        parser.error(f"unknown job or missing root: {args.job}")
    spark = build_session()
    result = available[args.job](spark, args.root)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
