"""Command line: run the segmentation job on a table of invoice lines.

    python -m segmint --lines /data/invoice_lines.parquet --out /data/segmentation \\
        [--k 5] [--publish /data/tables/segments]

Without ``--k`` the number of clusters is taken at the elbow of the
k = 2..19 cost curve; with it, the k = 1..29 curve is written for reference.
Writes the cost curve, the (cluster, segment) profile and the ordered CSV
export under ``--out``; with ``--publish`` the result also becomes the new
version of that table.
"""

from __future__ import annotations

import argparse
import logging

from segmint.plans.clustering import parse_k
from segmint.plans.segmentation import run_segmentation
from segmint.session import local_session
from segmint.sources import read_invoice_lines


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="segmint", description=__doc__.splitlines()[0])
    parser.add_argument("--lines", required=True, help="Parquet table of invoice lines")
    parser.add_argument("--out", required=True, help="folder for curve, profile and CSV")
    parser.add_argument("--k", help="number of clusters (1..29); automatic when omitted")
    parser.add_argument("--publish", help="table location to publish the result to")
    parser.add_argument("--cores", type=int, default=8, help="local cores when no cluster")
    args = parser.parse_args(argv)
    mode = "auto" if args.k is None else parse_k(args.k, high=29, text=True)
    logging.basicConfig(level=logging.INFO)
    spark = local_session(cores=args.cores)
    lines = read_invoice_lines(spark, args.lines)
    out = args.out.rstrip("/")
    run = run_segmentation(spark, lines, mode, curve_path=f"{out}/cost_curve",
                           csv_path=f"{out}/csv", profile_path=f"{out}/profile",
                           publish_to=args.publish, upload=bool(args.publish))
    logging.info("k=%s fallback=%s published=%s", run.k, run.fallback, run.published)


if __name__ == "__main__":
    main()
