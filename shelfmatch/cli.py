"""Command-line interface for the batch job, the streaming job and the predefined queries."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfmatch.jobs.match import (
    PREVIEW_PRODUCTS,
    BadInputError,
    preview,
    run_match_job,
)
from shelfmatch.plans import all_queries
from shelfmatch.rules import DEFAULT_RULES, TOKEN_RULES, MatchRules
from shelfmatch.sources.currencies import load_iso_currencies
from shelfmatch.sources.files import publishing, require_disjoint_paths
from shelfmatch.sources.json_lines import stream_lines
from shelfmatch.streaming.match import MatchStream


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    builder = SparkSession.builder.appName("shelfmatch").config(
        "spark.ui.enabled", "false"
    )
    spark = (builder.master(args.master) if args.master else builder).getOrCreate()
    try:
        args.run(spark, args)
    except BadInputError as error:
        print(f"shelfmatch: {error}", file=sys.stderr)
        return 1
    return 0


def _run_match(spark: SparkSession, args: argparse.Namespace) -> None:
    result = run_match_job(
        spark,
        args.products,
        args.listings,
        args.output,
        cheap_cutoff=args.cheap_cutoff,
        similarity_cutoff=args.similarity_cutoff,
        token_rule=args.token_rule,
        strict=args.strict,
        quarantine_path=args.quarantine,
    )
    if args.preview:
        preview_df = preview(result.matches, args.preview)
        sorted_df = preview_df.orderBy(
            "product_rank", "similarity", ascending=[True, False]
        )
        for row in sorted_df.toLocalIterator():
            print(
                f"{row.product_rank}. {row.product_name} [{row.similarity}] {row.title!r}"
            )
    print(result.report)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    require_disjoint_paths(
        spark, args.output, [args.products, args.listings, args.state]
    )
    rules = MatchRules(
        args.cheap_cutoff, args.similarity_cutoff, token_rule=args.token_rule
    )
    job = MatchStream(
        spark, args.state, args.products, load_iso_currencies(spark), rules
    )
    job.start(stream_lines(spark, args.listings)).awaitTermination()
    job.publish(args.output)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = all_queries()[args.name]
    if args.output is None:
        query(spark, args.tables).show(truncate=60)
        return
    require_disjoint_paths(spark, args.output, [args.tables])
    with publishing(spark, args.output) as staging_dir:
        query(spark, args.tables).write.parquet(staging_dir)


def _build_parser() -> argparse.ArgumentParser:
    job_parser = argparse.ArgumentParser(add_help=False)
    job_parser.add_argument(
        "--products", required=True, help="catalog JSON lines: a file or a folder"
    )
    job_parser.add_argument(
        "--listings", required=True, help="listing JSON lines: a file or a folder"
    )
    job_parser.add_argument(
        "--output", required=True, help="the folder that the result replaces"
    )
    job_parser.add_argument(
        "--cheap-cutoff", type=float, default=DEFAULT_RULES.cheap_cutoff
    )
    job_parser.add_argument(
        "--similarity-cutoff", type=float, default=DEFAULT_RULES.similarity_cutoff
    )
    job_parser.add_argument(
        "--token-rule", choices=TOKEN_RULES, default=DEFAULT_RULES.token_rule
    )

    parser = argparse.ArgumentParser(
        prog="shelfmatch", description="Link listings to a catalog."
    )
    parser.add_argument(
        "--master", help="such as local[4]; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)

    match_parser = subparsers.add_parser(
        "match", parents=[job_parser], help="match all listing files"
    )
    match_parser.add_argument(
        "--strict", action="store_true", help="fail if any line is bad"
    )
    match_parser.add_argument(
        "--quarantine", help="where bad lines go; by default OUTPUT-quarantine"
    )
    match_parser.add_argument(
        "--preview",
        type=int,
        nargs="?",
        const=PREVIEW_PRODUCTS,
        metavar="PRODUCTS",
        help="show the best-matched products, by default %(const)s, with all their listings",
    )
    match_parser.set_defaults(run=_run_match)

    stream_parser = subparsers.add_parser(
        "stream", parents=[job_parser], help="add newly arrived listing files"
    )
    stream_parser.add_argument(
        "--state", required=True, help="the folder that lasts from run to run"
    )
    stream_parser.set_defaults(run=_run_stream)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query over Parquet tables"
    )
    query_parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument(
        "--tables", required=True, help="the folder that holds the tables"
    )
    query_parser.add_argument(
        "--output", help="where to write Parquet; without it, some rows are shown"
    )
    query_parser.set_defaults(run=_run_query)
    return parser
