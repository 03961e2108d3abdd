"""Command-line interface for the corpus operators. Each reads Parquet tables and writes or prints its result."""

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from opsglass.llm.decontamination import decontaminate, find_contamination
from opsglass.llm.language_id import (
    PHRASES_PER_LANGUAGE,
    identify_languages,
    train_language_model,
)
from opsglass.llm.licenses import scan_licenses
from opsglass.llm.mixing import MixConfig, fixed_weights, mix_sources
from opsglass.llm.quality import clean_documents, judge_documents
from opsglass.llm.sentence_dedup import remove_repeated_sentences
from opsglass.llm.simhash import drop_near_duplicates, near_duplicate_groups
from opsglass.llm.suffix_dedup import remove_repeated_bytes
from opsglass.llm.token_store import read_tokens, write_tokens
from opsglass.llm.url_filter import (
    ReputationThresholds,
    label_page_quality,
    classify_urls,
    create_rule_table,
)
from opsglass.options import add_option, to_option_flag, get_option_value
from opsglass.session import build_session
from opsglass.sources.tables import InputError, require_path

_TABLE_TYPES = (DataFrame, DataFrame | None)


class SourceWeight(NamedTuple):
    """The mixing weight of one source."""

    source: str
    weight: float

    @classmethod
    def parse(cls, text: str) -> "SourceWeight":
        """SOURCE=WEIGHT, such as books=3"""
        source, weight = text.rsplit("=", 1)
        return cls(source, float(weight))


def mix(
    documents: DataFrame,
    weights: Sequence[SourceWeight],
    other_weight: float = 0.0,
    budget: float = 1.0,
    max_epochs: float = MixConfig.max_epochs,
    seed: int = MixConfig.seed,
) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count.

    `budget` is a multiple of the corpus word count. Sources not listed in `weights` use `other_weight`.
    """
    return mix_sources(
        documents,
        MixConfig(fixed_weights(dict(weights), other_weight), max_epochs, seed),
        budget,
    )


def label_languages(
    documents: DataFrame,
    labelled: DataFrame,
    phrases_per_language: int = PHRASES_PER_LANGUAGE,
) -> DataFrame:
    """Train a classifier on the `text` and `lang` of labelled rows and predict each document's language."""
    return identify_languages(
        documents, train_language_model(labelled, phrases_per_language)
    )


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame | None = None,
    rules: DataFrame | None = None,
    reputation: ReputationThresholds = ReputationThresholds(),
) -> DataFrame:
    """Allow or block each page's `url` by rule, falling back to host reputation.

    `rules` has `verdict`, `host` and `path` columns; `outcomes` has a `url` column and a `bad` flag. If
    `outcomes` is omitted, each page is labelled from the text of its own `html`.
    """
    outcomes = label_page_quality(pages) if outcomes is None else outcomes
    return classify_urls(
        pages,
        outcomes,
        create_rule_table(pages.sparkSession, []) if rules is None else rules,
        reputation,
    )


COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "scan-licenses": scan_licenses,
    "filter-urls": filter_urls,
    "label-languages": label_languages,
    "judge-quality": judge_documents,
    "clean": clean_documents,
    "remove-repeated-sentences": remove_repeated_sentences,
    "remove-repeated-bytes": remove_repeated_bytes,
    "group-near-duplicates": near_duplicate_groups,
    "drop-near-duplicates": drop_near_duplicates,
    "find-contamination": find_contamination,
    "decontaminate": decontaminate,
    "mix": mix,
    "write-tokens": write_tokens,
    "read-tokens": read_tokens,
}


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subcommand per operator and one option per parameter."""
    parser = ArgumentParser(
        "opsglass.llm",
        description="Prepare a text corpus for training language models.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        docstring = inspect.getdoc(function)
        command_parser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            formatter_class=RawDescriptionHelpFormatter,
        )
        for parameter in inspect.signature(function).parameters.values():
            if parameter.annotation in _TABLE_TYPES:
                required = parameter.default is parameter.empty
                command_parser.add_argument(
                    to_option_flag(parameter.name),
                    metavar="PATH",
                    required=required,
                    help="a Parquet table",
                )
            elif parameter.annotation is not SparkSession:
                add_option(
                    command_parser,
                    parameter.name,
                    parameter.annotation,
                    parameter.default,
                )
        command_parser.add_argument(
            "--out",
            metavar="PATH",
            help="a new folder for the whole result; else some is printed",
        )
    return parser


def _run_command(spark: SparkSession, args: Namespace) -> DataFrame:
    def resolve_argument(parameter: inspect.Parameter):
        if parameter.annotation is SparkSession:
            return spark
        value = get_option_value(
            args, parameter.name, parameter.annotation, parameter.default
        )
        if parameter.annotation not in _TABLE_TYPES or value is None:
            return value
        require_path(spark, value, f"table of {parameter.name}")
        return spark.read.parquet(value)

    if "store" in args:
        require_path(spark, args.store, "token store")
    function = COMMANDS[args.command]
    return function(
        *map(resolve_argument, inspect.signature(function).parameters.values())
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        result = _run_command(build_session(f"opsglass.llm {args.command}"), args)
    except InputError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=80)
