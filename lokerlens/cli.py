"""Run one job by name over a data folder and store its result.

    python -m lokerlens JOB FOLDER [--master local[8]] [--show 20]

The result is written as a new version folder under the session's output
folder (see ``lokerlens.session.output_dir``) and its path printed. With
spark-submit, call ``lokerlens.cli.main([...])`` from the submitted script.
"""

from __future__ import annotations

import argparse
import inspect

from .plans import cleaning, fields, ingest, io, reports
from .session import build_session, output_dir
from .sources.sinks import new_run_id, write_parquet
from .streaming import landing, skill_demand

MODULES = (cleaning, fields, ingest, io, reports, landing, skill_demand)


def jobs() -> dict:
    """Every public (spark, folder) job of the plans and streaming modules."""
    out = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if not (inspect.isfunction(fn) and fn.__module__ == module.__name__
                    and not name.startswith("_")):
                continue
            params = [p for p in inspect.signature(fn).parameters.values()
                      if p.default is inspect.Parameter.empty]
            if [p.name for p in params] == ["spark", "folder"]:
                out[name] = fn
    return out


def main(argv=None) -> str:
    parser = argparse.ArgumentParser(prog="lokerlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("folder", help="folder holding the postings and fetches tables")
    parser.add_argument("--master", default=None, help="Spark master; default from spark-submit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = jobs()[args.job](spark, args.folder)
    path = f"{output_dir(spark)}/results/{args.job}/{new_run_id()}"
    stored = write_parquet(result, path)
    if args.show:
        stored.show(args.show, truncate=False)
    print(path)
    return path
