"""Run the core batch jobs, streaming jobs and built-in queries from the command line."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfmill import queries
from shelfmill.jobs import text_jobs
from shelfmill.jobs.catalog_run import run_catalog_jobs
from shelfmill.jobs.exports import rank_tally_files
from shelfmill.operators.segmentation import DictionarySegmenter, ExternalSegmenter
from shelfmill.session import get_or_create_session
from shelfmill.streaming.watch import STREAMS, watch

_OPTIONS = {
    "--skip": {
        "dest": "pattern_files",
        "action": "append",
        "metavar": "FILE",
        "help": "noise patterns; repeatable",
    },
    "--ignore-case": {
        "dest": "case_sensitive",
        "action": "store_false",
        "help": "lower-case the text first",
    },
    "--no-segmentation": {
        "dest": "segment",
        "action": "store_false",
        "help": "split at white space only",
    },
    "--dictionary": {
        "metavar": "TABLE",
        "help": "Parquet table of the words to cut Han text into",
    },
    "--plug-in": {
        "metavar": "MODULE:FACTORY",
        "help": "your own segmenter, instead of a dictionary",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a bad id or record instead of skipping it",
    },
    "--shards": {
        "type": lambda n: int(n) or None,
        "metavar": "N",
        "help": "number of files; 0 lets Spark pick",
    },
    "--many-files": {
        "dest": "single_file",
        "action": "store_false",
        "help": "let the ranking span files",
    },
    "--single-file": {"action": "store_true", "help": "write the ranking as one file"},
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch as often as '5 minutes'",
    },
    "--files-per-batch": {
        "type": int,
        "metavar": "N",
        "help": "take in at most this many files at a time",
    },
}
_CLEANING = ["--skip", "--ignore-case"]
_SEGMENTATION = ["--no-segmentation", "--dictionary", "--plug-in"]
_GROUPING = ["--strict", "--shards"]


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions in :mod:`shelfmill.queries` that take ``(spark, data_dir)``, keyed by name."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name
        and "data_dir" in inspect.signature(function).parameters
    }


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a built-in query and write the result as Parquet, unless the query writes its own output."""
    query = discover_queries()[name]
    if "output" in inspect.signature(query).parameters:
        query(spark, data_dir, output=output)
    else:
        query(spark, data_dir).write.parquet(output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    choices = {"name": sorted(discover_queries()), "stream": STREAMS}

    def add_command(
        name: str,
        job: Callable,
        positionals: Sequence[str],
        options: Sequence[str] = (),
    ) -> None:
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
        command = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        command.set_defaults(job=job)
        for positional in positionals:
            command.add_argument(positional, choices=choices.get(positional))
        for option in options:
            command.add_argument(option, **_OPTIONS[option])

    paths = ["source", "output"]
    all_paths = ["categories", "commodities", "texts", "output"]
    add_command("rank-names", text_jobs.rank_names, paths, [*_CLEANING, "--many-files"])
    add_command(
        "shop-documents",
        text_jobs.build_shop_documents,
        paths,
        [*_CLEANING, *_SEGMENTATION, *_GROUPING],
    )
    add_command("commodity-paths", text_jobs.extract_commodity_paths, paths, _GROUPING)
    add_command("count-words", text_jobs.count_words, paths, [*_CLEANING, "--shards"])
    add_command("rank-tallies", rank_tally_files, paths, ["--single-file"])
    add_command(
        "run-all", run_catalog_jobs, all_paths, [*_CLEANING, *_SEGMENTATION, "--strict"]
    )
    add_command(
        "watch",
        watch,
        ["stream", "inbox", "output"],
        ["--every", "--files-per-batch", *_CLEANING, *_SEGMENTATION],
    )
    add_command("query", run_query, ["name", "data_dir", "output"])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    if len(options.keys() & {"segment", "dictionary", "plug_in"}) > 1:
        parser.error(f"choose only one of {', '.join(_SEGMENTATION)}")
    logging.basicConfig()
    logging.getLogger("shelfmill").setLevel(logging.INFO)

    spark = get_or_create_session()
    if "dictionary" in options:
        options["segmenter"] = DictionarySegmenter(
            spark.read.parquet(options.pop("dictionary"))
        )
    if "plug_in" in options:
        options["segmenter"] = ExternalSegmenter(
            pkgutil.resolve_name(options.pop("plug_in"))
        )
    result = options.pop("job")(spark, **options)
    if isinstance(result, dict):
        print(json.dumps(result))
    elif result is not None:
        result.show(truncate=False)
