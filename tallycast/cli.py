"""The command line: forecast from CSV files or from an earlier run, or run any job by name."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from tallycast import plans, streaming
from tallycast.operators.forecasting import DEFAULT_HORIZON
from tallycast.plans.runs import forecast_from_folder, run_from_csv
from tallycast.plans.steps import StageFailed
from tallycast.session import create_session
from tallycast.sources.outputs import Outputs

log = logging.getLogger("tallycast")


def find_jobs() -> dict[str, Callable]:
    """Return all jobs by name: public functions whose first parameters are ``spark, data_dir``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                parameters = list(inspect.signature(function).parameters)
                if parameters[:2] == ["spark", "data_dir"] and not name.startswith("_"):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its output (usually the result paths) and return the exit code."""
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        output_lines = arguments.command(arguments)
    except StageFailed as exc:
        log.error("%s", exc)
        return 1
    print("\n".join(output_lines))
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallycast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    forecast = subparsers.add_parser(
        "forecast", help="clean, train and forecast from two CSV files"
    )
    forecast.add_argument(
        "--reports", required=True, help="CSV file or folder of daily reports"
    )
    forecast.set_defaults(command=_forecast)
    reforecast = subparsers.add_parser(
        "reforecast", help="forecast from a run's folder, without training"
    )
    reforecast.set_defaults(command=_reforecast)
    for subparser in (forecast, reforecast):
        subparser.add_argument(
            "--countries", required=True, help="CSV file of countries to forecast"
        )
        subparser.add_argument(
            "--days", type=_days, default=DEFAULT_HORIZON, help="days to forecast"
        )
        subparser.add_argument(
            "--out", required=True, help="folder of features, models and reports"
        )

    run = subparsers.add_parser("run", help="run one job on a folder of Parquet tables")
    run.add_argument(
        "job", choices=find_jobs(), metavar="job", help="see the list command"
    )
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument(
        "--out", required=True, help="folder for the result and the job's own tables"
    )
    run.set_defaults(command=_run)

    subparsers.add_parser("list", help="describe the jobs").set_defaults(command=_list)
    return parser


def _days(text: str) -> int:
    if not text.isdecimal():
        raise argparse.ArgumentTypeError(
            f"expected a whole number of at least 0, got {text!r}"
        )
    return int(text)


def _forecast(arguments: argparse.Namespace) -> list[str]:
    spark = create_session()
    run_from_csv(
        spark, arguments.reports, arguments.countries, arguments.out, arguments.days
    )
    return Outputs(spark, arguments.out).table("report_document").paths()


def _reforecast(arguments: argparse.Namespace) -> list[str]:
    spark = create_session()
    forecast_from_folder(spark, arguments.countries, arguments.out, arguments.days)
    return Outputs(spark, arguments.out).table("report_document").paths()


def _run(arguments: argparse.Namespace) -> list[str]:
    spark = create_session(f"tallycast {arguments.job}")
    job = find_jobs()[arguments.job]
    job_kwargs = (
        {"out_dir": arguments.out}
        if "out_dir" in inspect.signature(job).parameters
        else {}
    )
    result_table = Outputs(spark, arguments.out).table(f"results/{arguments.job}")
    result_table.replace(job(spark, arguments.data, **job_kwargs))
    return result_table.paths()


def _list(_: argparse.Namespace) -> list[str]:
    return [
        f"{name:29}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in find_jobs().items()
    ]
