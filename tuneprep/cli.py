"""Command-line interface that exposes each plan as a subcommand and its parameters as arguments."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tuneprep.plans import (
    chat,
    comparison,
    dataset,
    generation,
    lengths,
    runs,
    scoring,
    streams,
    tokens,
    training,
)

Plan = Callable[..., DataFrame]

MODULES = (
    dataset,
    chat,
    tokens,
    lengths,
    training,
    generation,
    scoring,
    comparison,
    runs,
    streams,
)
DESCRIPTION = "Prepare, generate and evaluate chat fine-tuning data."

_SIMPLE_TYPES = {"int": int, "float": float, "str": str}


def discover_plans(modules: Sequence[ModuleType] = MODULES) -> dict[str, Plan]:
    """Return all plans keyed by name, in pipeline order."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def _parameters(plan: Plan) -> list[inspect.Parameter]:
    return list(inspect.signature(plan).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, default: object, annotation: str = ""
) -> None:
    """Add an option for a boolean, number, string or numeric tuple, or one option per field for a dataclass."""
    flag = "--" + name.rpartition(".")[2].replace("_", "-")
    common_kwargs = {
        "dest": name,
        "default": default,
        "metavar": "VALUE",
        "help": "default: %(default)s",
    }
    if is_dataclass(default):
        for field, value in vars(default).items():
            _add_option(parser, f"{name}.{field}", value)
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, dest=name, default=default
        )
    elif isinstance(default, tuple):
        parser.add_argument(flag, type=type(default[0]), nargs="+", **common_kwargs)
    elif arg_type := _SIMPLE_TYPES.get(
        annotation.partition(" | ")[0] or type(default).__name__
    ):
        parser.add_argument(flag, type=arg_type, **common_kwargs)


def build_parser(
    modules: Sequence[ModuleType] = MODULES, description: str = DESCRIPTION
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tuneprep", description=description)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="PLAN")
    for name, plan in discover_plans(modules).items():
        doc = inspect.getdoc(plan)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        for parameter in _parameters(plan):
            if parameter.default is parameter.empty:
                subparser.add_argument(
                    parameter.name, type=_SIMPLE_TYPES[parameter.annotation]
                )
            else:
                _add_option(
                    subparser, parameter.name, parameter.default, parameter.annotation
                )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the rows as Parquet instead of showing a few",
        )
    return parser


def build_plan_kwargs(plan: Plan, args: dict[str, object]) -> dict[str, object]:
    """Build the plan's keyword arguments from the parsed command-line arguments."""
    args = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in args.items()
    }
    kwargs = {}
    for parameter in _parameters(plan):
        name, default = parameter.name, parameter.default
        if is_dataclass(default):
            kwargs[name] = replace(
                default, **{field: args[f"{name}.{field}"] for field in vars(default)}
            )
        elif name in args:
            kwargs[name] = args[name]
    return kwargs


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = MODULES,
    description: str = DESCRIPTION,
) -> None:
    args = vars(build_parser(modules, description).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tuneprep").setLevel(logging.INFO)

    plan = discover_plans(modules)[args["command"]]
    spark = (
        SparkSession.builder.appName(f"tuneprep {plan.__name__}")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    result_df = plan(spark, **build_plan_kwargs(plan, args))
    if args["save"]:
        result_df.write.parquet(args["save"])
    else:
        result_df.show(truncate=60)
