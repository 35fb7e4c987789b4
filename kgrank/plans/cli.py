"""Command line for the three jobs, for use with ``spark-submit``.

    spark-submit --py-files kgrank.zip kgrank/plans/cli.py generate SOURCE WORKDIR [--fail-on-invalid] [--overwrite]
    spark-submit --py-files kgrank.zip kgrank/plans/cli.py rank WORKDIR [--damping D] [--epsilon E] [--max-iter K]
    spark-submit --py-files kgrank.zip kgrank/plans/cli.py filter WORKDIR MODE [--overwrite]
    spark-submit --py-files kgrank.zip kgrank/plans/cli.py pipeline SOURCE WORKDIR

(``kgrank.zip`` holds the package; or run ``python -m kgrank.plans.cli ...`` with a local
session).  The session comes
from the launcher; ``spark.checkpoint.dir`` should name a shared folder.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from kgrank.operators.extract import MODES, check_mode
from kgrank.plans import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kgrank")
    sub = parser.add_subparsers(dest="command", required=True)
    g = sub.add_parser("generate", help="N-Triples files -> dictionaries, W, F, statistics")
    g.add_argument("source")
    g.add_argument("workdir")
    g.add_argument("--fail-on-invalid", action="store_true")
    g.add_argument("--overwrite", action="store_true")
    r = sub.add_parser("rank", help="stored W and F -> stored term and triple scores")
    r.add_argument("workdir")
    r.add_argument("--damping", type=float, default=0.85)
    r.add_argument("--epsilon", type=float, default=0.001)
    r.add_argument("--max-iter", type=int, default=1000)
    r.add_argument("--overwrite", action="store_true")
    f = sub.add_parser("filter", help="stored scores -> N-Triples subgraph")
    f.add_argument("workdir")
    f.add_argument("mode", help=" | ".join(MODES))
    f.add_argument("--overwrite", action="store_true")
    p = sub.add_parser("pipeline", help="all three jobs, restartable by stage")
    p.add_argument("source")
    p.add_argument("workdir")
    args = parser.parse_args(argv)
    if args.command == "filter":
        check_mode(args.mode)

    spark = SparkSession.builder.appName(f"kgrank-{args.command}").getOrCreate()
    if args.command == "generate":
        row = jobs.generate_walk_matrices(spark, args.source, args.workdir,
                                          skip_invalid=not args.fail_on_invalid,
                                          overwrite=args.overwrite).first()
        print(json.dumps(row.asDict()))
    elif args.command == "rank":
        rep = jobs.rank_walk_matrices(spark, args.workdir, args.damping, args.epsilon, args.max_iter,
                                      overwrite=args.overwrite)
        print(json.dumps({"steps": rep.steps, "distance": rep.distance}))
    elif args.command == "filter":
        print(jobs.filter_job(spark, args.workdir, args.mode, overwrite=args.overwrite))
    else:
        print(json.dumps(jobs.rank_and_trim(spark, args.source, args.workdir)))


if __name__ == "__main__":
    main()
