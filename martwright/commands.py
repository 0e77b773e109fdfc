"""Expose functions whose first argument is a SparkSession as CLI subcommands."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from martwright.session import build_session

Job = Callable[..., DataFrame]


class CommandLineApp:
    """CLI whose subcommands each run a job and show or write the resulting DataFrame."""

    def __init__(self, name: str, description: str):
        self._parser = argparse.ArgumentParser(prog=name, description=description)
        self._commands = self._parser.add_subparsers(required=True, metavar="COMMAND")

    def command(self, **arg_options: dict[str, Any]) -> Callable[[Job], Job]:
        """Register a subcommand. Arguments are strings unless ``arg_options`` sets a type."""

        def register(job: Job) -> Job:
            name = job.__name__.replace("_", "-")
            subparser = self._commands.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            for parameter in list(inspect.signature(job).parameters.values())[1:]:
                options = arg_options.get(parameter.name, {})
                if parameter.default is parameter.empty:
                    subparser.add_argument(parameter.name, **options)
                else:
                    flag = "--" + parameter.name.replace("_", "-")
                    subparser.add_argument(flag, default=parameter.default, **options)
            subparser.add_argument(
                "--output", help="write the result to this new Parquet folder"
            )
            subparser.add_argument(
                "--full", action="store_true", help="show values uncut, one to a line"
            )
            subparser.set_defaults(run=job)
            return job

        return register

    def main(self, argv: Sequence[str] | None = None) -> None:
        """Run the selected subcommand and show or write its result."""
        args = vars(self._parser.parse_args(argv))
        job, output_path, show_full = (
            args.pop(name) for name in ("run", "output", "full")
        )
        result = job(SparkSession.getActiveSession() or build_session(), **args)
        if output_path:
            result.write.parquet(output_path)
        else:
            result.show(truncate=0 if show_full else 40, vertical=show_full)
