"""Run a batch job from the command line."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tabwright import plans
from tabwright.session import build_session
from tabwright.sources.outputs import Outputs


def discover_jobs(
    modules: Sequence[ModuleType] = (),
) -> dict[str, Callable[..., DataFrame]]:
    """The public functions that take a session and a data folder, by name; by default those in ``tabwright.plans``."""
    module_infos = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    modules = modules or [importlib.import_module(info.name) for info in module_infos]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    """List the jobs, or run one and write its result as Parquet to ``<out_dir>/result``."""
    jobs = discover_jobs(modules)
    parser = argparse.ArgumentParser(prog="tabwright", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=jobs, metavar="job")
    run_parser.add_argument("data_dir", help="the folder that holds the input tables")
    run_parser.add_argument(
        "out_dir", help="the folder for the result and whatever else the job delivers"
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tabwright").setLevel(logging.INFO)
    spark = build_session(args.job)
    job = jobs[args.job]
    accepts_out_dir = "out_dir" in inspect.signature(job).parameters
    result = job(
        spark, args.data_dir, **({"out_dir": args.out_dir} if accepts_out_dir else {})
    )
    Outputs(spark, args.out_dir).write_table("result", result)
