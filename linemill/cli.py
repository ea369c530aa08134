"""Command-line interface with one subcommand per entry point, generated from its signature."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from linemill.jobs import (
    corpus,
    matrices,
    movies,
    points,
    products,
    staff,
    trips,
    videos,
)
from linemill.queries import run_query
from linemill.session import build_session
from linemill.streaming.inbox import run_stream_text_inbox

ENTRY_POINTS = (
    movies.run_genre_count,
    movies.run_genre_count_third_field,
    trips.run_weekday_totals_month_first,
    trips.run_weekday_totals_day_first,
    trips.run_load_trips,
    trips.run_secondary_sort_trips,
    trips.run_weekday_totals_merge,
    trips.run_stream_weekday_totals,
    trips.run_stream_weekly_trips,
    videos.run_top_categories_by_rating,
    videos.run_stream_top_categories,
    staff.run_select_high_salaries,
    staff.run_stream_high_salaries,
    corpus.run_word_count,
    corpus.run_inverted_index,
    corpus.run_inverted_index_update,
    corpus.run_word_concordance,
    corpus.run_stream_word_count,
    products.run_lookup_join_large,
    products.run_lookup_join_small,
    products.run_product_code_joins,
    products.run_sort_products_by_key,
    products.run_code_dictionary_upsert,
    products.run_stream_product_lookup,
    products.run_stream_product_code_join,
    matrices.run_matrix_add_folder,
    matrices.run_matrix_add_pair,
    matrices.run_matrix_multiply,
    matrices.run_stream_matrix_sum,
    points.run_kmeans_fit,
    points.run_kmeans_single_round,
    points.run_kmeans_auto_start,
    run_stream_text_inbox,
    run_query,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = vars(build_parser().parse_args(argv))
    job, name = args.pop("run"), args.pop("job")
    job(build_session(f"linemill {name}"), **args)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser: required job parameters become positional arguments, the rest options."""
    parser = argparse.ArgumentParser(prog="linemill")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job in ENTRY_POINTS:
        name = job.__name__.removeprefix("run_").replace("_", "-")
        doc = inspect.getdoc(job)
        _add_job_arguments(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    subparser.set_defaults(run=job)
    _, *parameters = inspect.signature(job, eval_str=True).parameters.values()
    for parameter in parameters:
        arg_type = int if parameter.annotation is int else str
        if parameter.default is parameter.empty:
            subparser.add_argument(
                parameter.name, type=arg_type, metavar=parameter.name.upper()
            )
        elif parameter.annotation is bool:
            subparser.add_argument(f"--{parameter.name}", action="store_true")
        else:
            kwargs = {
                "type": arg_type,
                "default": parameter.default,
                "help": "default: %(default)r",
            }
            subparser.add_argument(f"--{parameter.name}", **kwargs)
