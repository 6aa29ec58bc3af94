"""Command-line interface: one subcommand per job, plus ``query`` for the predefined queries."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from storecast import schemas
from storecast.models import registry
from storecast.models.forest import CALENDAR_MODES, ForestSettings
from storecast.models.lstm import LstmSettings
from storecast.models.sequence import FAMILIES
from storecast.operators.series import WINDOW_LENGTH
from storecast.plans import forecasting, full_run, preparation, refresh, reporting
from storecast.queries.catalog import discover_queries
from storecast.session import build_session, tune_partitioning
from storecast.sources import files
from storecast.sources.csv_headers import validate_headers, load_inferred
from storecast.sources.csv_lines import load_lines, read_lines
from storecast.sources.tables import read_checked, write_table

_INPUT_SCHEMAS = {
    "history": schemas.HISTORY,
    "horizon": schemas.HORIZON,
    "stores": schemas.STORES,
}

_PATH_HELP = {
    "history": "the booked trading days",
    "horizon": "the days to forecast",
    "stores": "the store list",
    "prepared": "the output folder of the prepare command",
    "models": "a folder of saved models, of which the one in service or else the newest is used",
    "reports": "the late and restated daily reports",
    "files": "a CSV file or a folder of them",
    "data": "a folder that holds each table as <name>.parquet",
    "output": "the folder to write to",
}


def _add_settings_arguments(parser: ArgumentParser, settings_cls: type) -> None:
    """Add a command-line option for each field of a settings dataclass."""
    group = parser.add_argument_group(
        settings_cls.__name__, settings_cls.__doc__.replace("``", "")
    )
    for field in fields(settings_cls):
        option = f"--{field.name.replace('_', '-')}"
        default = field.default
        group.add_argument(
            option, type=type(default), default=default, help=f"default: {default}"
        )


def _settings[T](options: Namespace, settings_cls: type[T]) -> T:
    try:
        return settings_cls(
            **{
                field.name: getattr(options, field.name)
                for field in fields(settings_cls)
            }
        )
    except ValueError as error:
        raise SystemExit(error) from error


def _read_csv_lines(
    spark: SparkSession, options: Namespace, input_name: str
) -> DataFrame:
    """Read an input's raw CSV lines and validate that headers list the schema columns in order."""
    lines_df = read_lines(spark, getattr(options, input_name))
    validate_headers(lines_df, _INPUT_SCHEMAS[input_name])
    return lines_df


def _read_inputs(
    spark: SparkSession, options: Namespace, *input_names: str
) -> list[DataFrame]:
    """Read the named inputs. CSV is staged in the output directory, with bad rows quarantined."""
    tables = []
    for name in input_names:
        path = getattr(options, name)
        schema = _INPUT_SCHEMAS[name]
        if options.csv:
            lines_df = _read_csv_lines(spark, options, name)
            load_result = load_lines(
                lines_df, schema, f"{options.output}/loaded/{name}"
            )
            tables.append(load_result.rows.select(schema.names))
        else:
            tables.append(read_checked(spark, path, schema))
    return tables


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load CSV files with headers into a table, matching columns by name and inferring types."""
    load_result = load_inferred(read_lines(spark, options.files), options.output)
    load_result.layouts.show(truncate=False)
    load_result.columns.show(load_result.columns.count(), truncate=False)


def _prepare(spark: SparkSession, options: Namespace) -> None:
    """Clean the three inputs and publish the merged history and horizon as CSV."""
    if options.csv:
        line_dfs = (_read_csv_lines(spark, options, name) for name in _INPUT_SCHEMAS)
        preparation.prepare_files(*line_dfs, options.output)
    else:
        preparation.prepare_tables(
            *_read_inputs(spark, options, *_INPUT_SCHEMAS), options.output
        )


def _report(spark: SparkSession, options: Namespace) -> None:
    """Write all sales reports from the merged tables."""
    reporting.write_reports(
        *preparation.read_merged(spark, options.prepared), options.output
    )


def _forecast(spark: SparkSession, options: Namespace) -> None:
    """Train and save a random forest model, then use it to forecast the horizon."""
    settings = _settings(options, ForestSettings)
    tables = _read_inputs(spark, options, *_INPUT_SCHEMAS)
    forecasting.run_forest_forecast(*tables, options.output, settings)


def _get_serving_model_path(spark: SparkSession, models_dir: str) -> str:
    model_path = registry.get_production_model_path(spark, models_dir)
    if model_path is None:
        raise SystemExit(f"There is no saved model in {models_dir}")
    return model_path


def _models(spark: SparkSession, options: Namespace) -> None:
    """List the saved models in a directory with their type, completeness and serving status."""
    models_df = registry.list_saved_models(spark, options.models)
    models_df.show(models_df.count(), truncate=False)


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Retrain a forecast run's random forest on corrected sales and serve the better model."""
    refresh.refresh_model(
        _get_serving_model_path(spark, f"{options.output}/{forecasting.MODELS}"),
        read_checked(spark, options.history, schemas.HISTORY),
        read_checked(spark, options.reports, schemas.DAY_REPORTS),
        read_checked(spark, options.stores, schemas.STORES),
        options.output,
        _settings(options, ForestSettings),
    ).show()


def _score(spark: SparkSession, options: Namespace) -> None:
    """Forecast a horizon with a saved random forest model, without retraining."""
    model_path = _get_serving_model_path(spark, options.models)
    tables = _read_inputs(spark, options, "horizon", "stores")
    forecast_df = forecasting.score_saved_forest(model_path, *tables, options.holidays)
    write_table(forecast_df, f"{options.output}/{forecasting.FORECAST}")


def _sequence(spark: SparkSession, options: Namespace) -> None:
    """Train and save a sequence model, then predict each day from the preceding days."""
    settings = _settings(options, LstmSettings)
    (history_df,) = _read_inputs(spark, options, "history")
    forecasting.run_sequence_forecast(
        history_df,
        options.output,
        options.family,
        options.window,
        options.days_ahead,
        settings,
    )


def _next_day(spark: SparkSession, options: Namespace) -> None:
    """Forecast each store's next day from corrected sales, using a saved sequence model."""
    forecasting.run_next_day_forecast(
        _get_serving_model_path(spark, options.models),
        read_checked(spark, options.history, schemas.HISTORY),
        read_checked(spark, options.reports, schemas.DAY_REPORTS),
        options.output,
    )


def _run_all(spark: SparkSession, options: Namespace) -> None:
    """Run preparation, reporting and forecasting on Parquet inputs, resuming an interrupted run."""
    full_run.run_all(
        spark, options.history, options.horizon, options.stores, options.output
    ).show()


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query and either show its first rows or write the full result."""
    query = discover_queries()[options.name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    result_df = query(
        spark, options.data, *([options.output] if accepts_output_dir else [])
    )
    if options.output:
        write_table(result_df, f"{options.output}/{options.name}")
    else:
        result_df.show(options.rows)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="storecast", description="Retail sales analytics on Spark."
    )
    parser.add_argument("--log-file", help="also append the job log to this local file")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Callable[..., None], *path_args: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_PATH_HELP[path_arg]
            )
        return subparser

    add_command("load", _load, "files", "output")
    prepare_cmd = add_command("prepare", _prepare, *_INPUT_SCHEMAS, "output")
    add_command("report", _report, "prepared", "output")
    forecast_cmd = add_command("forecast", _forecast, *_INPUT_SCHEMAS, "output")
    refresh_cmd = add_command(
        "refresh", _refresh, "history", "reports", "stores", "output"
    )
    for cmd in (forecast_cmd, refresh_cmd):
        _add_settings_arguments(cmd, ForestSettings)
    add_command("models", _models, "models")
    score_cmd = add_command("score", _score, "models", "horizon", "stores", "output")
    score_cmd.add_argument(
        "--holidays",
        choices=CALENDAR_MODES,
        default="saved",
        help="use the holidays saved with the model, those marked in the horizon, or both",
    )
    sequence_cmd = add_command("sequence", _sequence, "history", "output")
    sequence_cmd.add_argument("--family", choices=FAMILIES, default="linear")
    sequence_cmd.add_argument("--window", type=int, default=WINDOW_LENGTH)
    sequence_cmd.add_argument(
        "--days-ahead", type=int, default=0, help="also forecast this many days"
    )
    _add_settings_arguments(sequence_cmd, LstmSettings)
    add_command("next-day", _next_day, "models", "history", "reports", "output")
    for cmd in (prepare_cmd, forecast_cmd, score_cmd, sequence_cmd):
        cmd.add_argument(
            "--csv", action="store_true", help="inputs are CSV, not Parquet"
        )
    add_command("run-all", _run_all, *_INPUT_SCHEMAS, "output")

    query_cmd = add_command("query", _query, "data")
    query_cmd.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    query_cmd.add_argument("--output", help=_PATH_HELP["output"])
    query_cmd.add_argument("--rows", type=int, default=20, help="how many rows to show")
    return parser


def _configure_logging(log_file: str | None) -> None:
    handlers = [
        logging.StreamHandler(),
        *([logging.FileHandler(log_file)] if log_file else []),
    ]
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(name)s: %(message)s", handlers=handlers
    )
    logging.getLogger("storecast").setLevel(logging.INFO)


def _get_input_size_bytes(spark: SparkSession, options: Namespace) -> int:
    total_bytes = 0
    for name in sorted((_PATH_HELP.keys() - {"output"}) & vars(options).keys()):
        path = getattr(options, name)
        if not files.exists(spark, path):
            raise SystemExit(f"--{name} names no file or folder: {path}")
        total_bytes += files.fingerprint(spark, path)["bytes"]
    return total_bytes


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
        return
    _configure_logging(options.log_file)
    spark = build_session()
    tune_partitioning(spark, _get_input_size_bytes(spark, options))
    try:
        options.run(spark, options)
    except schemas.SchemaMismatchError as error:
        raise SystemExit(error) from error
