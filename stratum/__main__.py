"""Command line: run the monthly refresh or one job, e.g. under ``spark-submit``.

    python -m stratum full-refresh LANDING_FOLDER STORE_ROOT [--as-of-year YEAR]
    python -m stratum run catalogue.genre_pair_counts_job SNAPSHOT_FOLDER OUTPUT_FOLDER [--as-of-year YEAR]

``run`` takes any ``<module>.<name>_job`` of ``stratum.plans`` and writes its result as
Parquet to OUTPUT_FOLDER (replacing it).  The session comes from ``spark-submit`` or the
environment; set ``spark.checkpoint.dir`` for jobs that iterate or rank.
"""

from __future__ import annotations

import argparse
import importlib
import logging
import sys

from pyspark.sql import SparkSession

from stratum.plans import layers
from stratum.sources.tables import write_table


def resolve_job(path: str):
    """The ``(spark, snapshot_dir)`` job named ``<module>.<name>_job`` in ``stratum.plans``."""
    module_name, _, attribute = path.rpartition(".")
    if not module_name or not attribute.endswith("_job"):
        raise ValueError(f"expected <module>.<name>_job, got {path!r}")
    module = importlib.import_module(f"stratum.plans.{module_name}")
    return getattr(module, attribute)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stratum", description=__doc__.split("\n\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)
    refresh = commands.add_parser("full-refresh", help="rebuild every layer from a landing folder")
    refresh.add_argument("landing")
    refresh.add_argument("root")
    refresh.add_argument("--as-of-year", type=int, help="reporting year, by default the current one")
    run = commands.add_parser("run", help="run one job over a snapshot folder and store its result")
    run.add_argument("job")
    run.add_argument("snapshot")
    run.add_argument("output")
    run.add_argument("--as-of-year", type=int, help="reporting year of a ranking, by default the current one")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("py4j").setLevel(logging.WARNING)

    session = spark or SparkSession.builder.appName(f"stratum {args.command}").getOrCreate()
    if args.command == "full-refresh":
        curated = layers.full_refresh(session, args.landing, args.root, args.as_of_year)
        print(f"curated top_actors: {curated.count()} rows")
    else:
        year = {} if args.as_of_year is None else {"as_of_year": args.as_of_year}
        result = resolve_job(args.job)(session, args.snapshot, **year)
        write_table(result, args.output)
        print(f"{args.job}: wrote {session.read.parquet(args.output).count()} rows to {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
