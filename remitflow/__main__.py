"""Run one job from the command line and write its result as Parquet.

    python -m remitflow <query> <dataset-folder> <output-folder> [--master local[*]]

``<query>`` is the name of a plan function in ``remitflow.plans`` (for
example ``transfer_paths``, ``top_senders`` or ``run_transfer_stream``).
The output folder must not exist yet. Set ``spark.checkpoint.dir`` to
shared storage (``--conf spark.checkpoint.dir=...``) when running on a
cluster.
"""

from __future__ import annotations

import argparse
import inspect

from remitflow.plans import graphs, models, pipeline, reports, streams
from remitflow.session import build_session

_MODULES = (streams, pipeline, reports, graphs, models)


def find_query(name: str):
    """The plan function called ``name`` taking ``(spark, folder)``."""
    for module in _MODULES:
        fn = getattr(module, name, None)
        if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m remitflow", description=__doc__.splitlines()[0])
    parser.add_argument("query")
    parser.add_argument("folder", help="dataset folder holding <name>.parquet tables")
    parser.add_argument("output", help="new folder for the result (Parquet)")
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], help="key=value Spark setting")
    args = parser.parse_args(argv)
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, f"remitflow-{args.query}", conf)
    find_query(args.query)(spark, args.folder).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
