"""Command-line interface. Under spark-submit, commands run on the target cluster."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelwise import defaults
from reelwise.jobs import ingest
from reelwise.jobs.site import RecommendationService
from reelwise.jobs.startup import run_startup
from reelwise.jobs.text import top_words_in_files
from reelwise.operators.ratings import explode_profiles
from reelwise.plans import index
from reelwise.runtime import submitted_session
from reelwise.sources.store import Store
from reelwise.sources.tables import SCHEMAS


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and write its result to `--output` or print its first rows."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for kind, jobs in (("query", index.queries()), ("stream", index.streams())):
            for name, job in jobs.items():
                print(f"{kind:7}{name:31}{_get_help_text(job)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelwise").setLevel(logging.INFO)
    result = args.run(submitted_session(), args)
    if result is None:
        return
    if args.output:
        result.write.save(args.output, args.format)
    else:
        result.show(defaults.NUM_RECOMMENDATIONS, truncate=60)


def _run_startup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV files, tune the rank, fit a model and publish recommendations for new users."""
    profiles = None
    if args.profiles:
        raw_profiles = spark.read.schema(SCHEMAS["user_profiles"]).parquet(
            args.profiles
        )
        profiles = explode_profiles(raw_profiles)
    dataset_dirs = args.small or args.complete, args.complete
    return run_startup(Store(spark, args.store), *dataset_dirs, profiles, args.scale)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load rating or movie CSV files into a typed table."""
    job = ingest.ingest_ratings if args.kind == "ratings" else ingest.ingest_catalog
    return job(Store(spark, args.store), dict(args.dataset))


def _show_recommendations(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a user's published recommendations."""
    return RecommendationService(Store(spark, args.store)).top(args.user)


def _search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Find movies whose title contains the given text."""
    return RecommendationService(Store(spark, args.store)).search(args.text)


def _lookup_title(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Look up a movie's title."""
    return RecommendationService(Store(spark, args.store)).title(args.movie)


def _predict_rating(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Predict a user's rating of a movie."""
    return RecommendationService(Store(spark, args.store)).predict(
        args.movie, args.user
    )


def _rate_movie(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rate a movie, retrain and show the user's updated recommendations."""
    return RecommendationService(Store(spark, args.store)).rate(
        args.movie, args.stars, args.user
    )


def _find_top_words(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Find the most frequent words in a text file or directory."""
    return top_words_in_files(spark, args.path, args.k)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query over a directory of tables."""
    query = index.queries()[args.name]
    if not args.store:
        return query(spark, args.data_dir)
    if "store_dir" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{args.name} publishes nothing; use --output to keep its result"
        )
    return query(spark, args.data_dir, store_dir=args.store)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream new files from a directory and publish after each micro-batch."""
    start_stream = index.streams()[args.name]
    start_stream(
        Store(spark, args.store), args.inbox, args.data_dir, args.interval
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries and streams.")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_help_text(handler), description=_get_help_text(handler)
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        if handler is not _run_stream:
            subparser.add_argument("--output", help="a new folder for the whole result")
            subparser.add_argument(
                "--format", choices=["parquet", "json"], default="parquet"
            )
        return subparser

    startup_parser = add_command("start-up", _run_startup, "store", "complete")
    startup_parser.add_argument(
        "--small", help="a smaller delivery to choose the rank on"
    )
    startup_parser.add_argument(
        "--profiles", help="a Parquet table of new users' profiles"
    )
    startup_parser.add_argument(
        "--scale", type=float, default=1.0, help="a factor for profile stars"
    )

    ingest_parser = add_command("ingest", _run_ingest, "store")
    ingest_parser.add_argument("kind", choices=["ratings", "catalog"])
    ingest_parser.add_argument(
        "--dataset", nargs=2, action="append", required=True, metavar=("NAME", "PATH")
    )

    add_command("search", _search, "store", "text")
    add_command("title", _lookup_title, "store", "movie")
    for user_parser in (
        add_command("top", _show_recommendations, "store"),
        add_command("predict", _predict_rating, "store", "movie"),
        add_command("rate", _rate_movie, "store", "movie", "stars"),
    ):
        user_parser.add_argument("--user", type=int, default=defaults.ANONYMOUS_USER_ID)

    top_words_parser = add_command("top-words", _find_top_words, "path")
    top_words_parser.add_argument("-k", type=int, default=defaults.NUM_TOP_WORDS)

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=index.queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument("--store", help="where to publish, for queries that do")

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("name", choices=index.streams(), metavar="name")
    stream_parser.add_argument("store")
    stream_parser.add_argument("inbox")
    stream_parser.add_argument(
        "--data-dir", default=".", help="the folder of the fixed tables"
    )
    stream_parser.add_argument(
        "--interval", help="such as '5 minutes'; else catch up and stop"
    )
    return parser


def _get_help_text(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("%", " percent")
