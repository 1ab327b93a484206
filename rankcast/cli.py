"""The command line: list and run jobs, train and apply saved models, or run the ranking workflow."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rankcast.models.rankers import RANKERS
from rankcast.plans.hotels.ranking import (
    Recipe,
    rank_batch,
    rank_lines,
    save_ranking_model,
)
from rankcast.plans.hotels.workflow import STAGES, run_workflow, workflow_summary
from rankcast.plans.mood.forecast import forecast_from_lines
from rankcast.plans.registry import discover_jobs, writes_outputs
from rankcast.runtime import release_scratch
from rankcast.session import build_session
from rankcast.sources import files
from rankcast.sources.outputs import Outputs
from rankcast.sources.tables import read_table


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, decoding the value as JSON and falling back to the raw string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--input", required=True, help="folder that holds the input tables"
    )
    common_parser.add_argument(
        "--output",
        required=True,
        help="folder to write to; nothing in it is overwritten",
    )
    common_parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    settings_parser = argparse.ArgumentParser(add_help=False)
    settings_parser.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting",
    )

    parser = argparse.ArgumentParser(prog="rankcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job and what it is for")
    run_parser = subparsers.add_parser(
        "run",
        parents=[common_parser, settings_parser],
        help="run one job and write its result",
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument(
        "--format",
        choices=("parquet", "csv"),
        default="parquet",
        help="format of the result",
    )
    train_parser = subparsers.add_parser(
        "train",
        parents=[common_parser, settings_parser],
        help="save a ranker with all that ranking needs",
    )
    train_parser.add_argument("--ranker", choices=RANKERS, default="lambda")
    train_parser.add_argument(
        "--features",
        help="a JSON list of features, such as select_ranking_features saves",
    )
    train_parser.add_argument(
        "--unclicked-share",
        type=float,
        help="the share of unclicked training rows to learn from",
    )
    rank_parser = subparsers.add_parser(
        "rank", parents=[common_parser], help="rank new searches with a saved ranker"
    )
    rank_parser.add_argument(
        "--model", required=True, help="the output folder of `train`"
    )
    rank_parser.add_argument(
        "--table",
        choices=("score_impressions", "impression_lines"),
        default="score_impressions",
    )
    forecast_parser = subparsers.add_parser(
        "forecast",
        parents=[common_parser],
        help="forecast from sensor_lines with a saved model",
    )
    forecast_parser.add_argument(
        "--model", required=True, help="the output folder of the job forecast_mood"
    )
    workflow_parser = subparsers.add_parser(
        "workflow", parents=[common_parser], help="run or resume the ranking workflow"
    )
    workflow_parser.add_argument("--ranker", choices=RANKERS, default="lambda")
    workflow_parser.add_argument("--run-name", default="main")
    workflow_parser.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])
    return parser


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[options.job]
    outputs = Outputs(spark, options.output)
    result_df = job(
        spark,
        options.input,
        *([options.output] if writes_outputs(job) else []),
        **dict(options.set),
    )
    if options.format == "parquet":
        return outputs.table("result", result_df)
    outputs.csv("result", result_df)
    return result_df


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI with `argv`, which defaults to the process's command-line arguments."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rankcast").setLevel(logging.INFO)
    spark = build_session(master=options.master)
    if options.command == "run":
        _run_job(spark, options).show()
    elif options.command == "train":
        features = (
            files.read_json(spark, options.features)
            if options.features
            else Recipe.features
        )
        recipe = Recipe(
            options.ranker, features, options.unclicked_share, dict(options.set)
        )
        save_ranking_model(spark, options.input, options.output, recipe).show()
    elif options.command == "rank":
        rank_fn = rank_batch if options.table == "score_impressions" else rank_lines
        rank_fn(
            read_table(spark, options.input, options.table),
            options.model,
            options.output,
        ).show()
    elif options.command == "forecast":
        forecast_from_lines(
            read_table(spark, options.input, "sensor_lines"),
            options.model,
            options.output,
        ).show()
    else:
        workflow_args = (options.ranker, options.run_name, options.stop_after)
        workflow_summary(
            run_workflow(spark, options.input, options.output, *workflow_args)
        ).show()
    release_scratch(spark)
