"""Run one named query from the command line.

    python -m cardrisk <query> <table-folder> [--out FOLDER] [--show N]

or, on a cluster, ``spark-submit --py-files cardrisk.zip -m cardrisk ...``
(or a small launcher calling :func:`main`).  With ``--out`` the result is
written there as Parquet; otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from cardrisk import catalog
from cardrisk.session import build_session


def query_names() -> list[str]:
    return sorted(
        n for n, f in vars(catalog).items() if callable(f) and not n.startswith("_") and f.__module__ == catalog.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cardrisk", description="Run a named cardrisk query over a table folder.")
    parser.add_argument("query", help="query name, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder holding the stored tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[*]")
    args = parser.parse_args(argv)
    if args.query == "list":
        print("\n".join(query_names()))
        return 0
    if args.query not in query_names() or not args.folder:
        parser.error("give a query name from 'list' and a table folder")
    spark = build_session(args.master)
    df = getattr(catalog, args.query)(spark, args.folder)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
