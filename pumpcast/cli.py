"""The command line: ``python -m pumpcast <job> --workspace <folder> ...``."""

from __future__ import annotations

import argparse
import logging
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame

from pumpcast.config import (
    CsvLayout,
    FeedLayout,
    MetricNames,
    MonitorSettings,
    Run,
    Settings,
)
from pumpcast.jobs import (
    challenger,
    cycle,
    downloads,
    monitoring,
    prepare,
    serving,
    training,
)
from pumpcast.plans.daily import Market, aggregate_daily_maxima
from pumpcast.plans.features import build_features
from pumpcast.plans.rivals import ForestSettings
from pumpcast.session import build_session
from pumpcast.sources.inputs import Inputs
from pumpcast.sources.landing import Landing
from pumpcast.sources.splits import SPLITS_TABLE
from pumpcast.sources.workspace import Workspace
from pumpcast.streaming.alerts import PerformanceAlerts, PriceJumpAlerts
from pumpcast.streaming.models import FeatureUpdates, Retraining
from pumpcast.streaming.prices import DailyMaxima, PageIngest, QuoteConversion
from pumpcast.tracking.metric_log import MetricLog
from pumpcast.tracking.registry import ModelRegistry
from pumpcast.tracking.runs import RunLog

SECTIONS = ("settings", "feed", "csv", "run", "metrics", "forest", "monitor")
INPUT_PATHS = ("feed", "quotes", "rates", "series")
STREAMING_JOBS = (
    PageIngest,
    DailyMaxima,
    QuoteConversion,
    FeatureUpdates,
    Retraining,
    PerformanceAlerts,
    PriceJumpAlerts,
)


def read_config(path: str | None, overrides: Sequence[str]) -> dict[str, dict]:
    """The sections of a TOML file, with lines such as ``settings.predict_days=7`` laid over them."""
    config: dict[str, dict] = {section: {} for section in SECTIONS}
    for text in [Path(path).read_text() if path else "", *overrides]:
        for section, values in tomllib.loads(text).items():
            if section not in config:
                raise ValueError(f"unknown section {section!r}; choose from {SECTIONS}")
            config[section] |= {
                k: tuple(v) if isinstance(v, list) else v for k, v in values.items()
            }
    return config


def _monitor_settings(settings: Settings, configured: dict) -> MonitorSettings:
    """Unless configured otherwise, both baselines are the first year of training."""
    start = configured.get("baseline_start", settings.first_training_date)
    end = start + timedelta(days=364)
    return replace(MonitorSettings(settings.as_of, start, end, end), **configured)


class Call:
    """What the command line and the configuration ask for."""

    def __init__(self, args: argparse.Namespace):
        config = read_config(args.config, args.set)
        now = datetime.now()
        as_of = args.as_of or config["settings"].get("as_of", now.date())
        self.args = args
        self.settings = Settings(**config["settings"] | {"as_of": as_of})
        self.monitor = _monitor_settings(self.settings, config["monitor"])
        key = args.run_key or f"{now:%Y%m%d-%H%M%S}"
        self.run = Run(
            key, now, metric_names=MetricNames(**config["metrics"]), **config["run"]
        )
        self.forest = ForestSettings(**config["forest"])
        self.layouts = FeedLayout(**config["feed"]), CsvLayout(**config["csv"])
        self.workspace = Workspace(build_session(), args.workspace)

    @property
    def landing(self) -> Landing:
        """The landing folder, for the jobs that read its tables in their declared columns."""
        if self.args.landing is None:
            raise SystemExit("this job needs --landing")
        if self.layouts != (FeedLayout(), CsvLayout()):
            raise SystemExit(
                "this job reads the standard columns; leave out [feed] and [csv]"
            )
        return Landing(self.workspace.spark, self.args.landing)

    @property
    def inputs(self) -> Inputs:
        """The paths given, completed from the landing folder if there is one."""
        given = {
            name: path for name in INPUT_PATHS if (path := getattr(self.args, name))
        }
        given["feed_layout"], given["csv_layout"] = self.layouts
        if self.args.landing:
            return replace(
                Inputs.landed(Landing(self.workspace.spark, self.args.landing)), **given
            )
        if not {"feed", "quotes", "rates"} <= set(given):
            raise SystemExit(
                "this job needs --landing, or --feed, --quotes and --rates"
            )
        return Inputs(**given)

    @property
    def market(self) -> Market:
        return Market.read(self.workspace.spark, self.inputs)


def _adopt(call: Call) -> DataFrame:
    """Take over the runs, metrics and model versions that were tracked elsewhere."""
    runs, metrics, versions = map(
        call.landing.read, ("training_runs", "run_metrics", "model_versions")
    )
    RunLog(call.workspace).adopt(runs)
    MetricLog(call.workspace).adopt(runs, metrics)
    registry = ModelRegistry(call.workspace)
    registry.adopt(versions, runs)
    return registry.versions()


def _validate(call: Call) -> DataFrame:
    """Quarantine and count the faulty rows of the landed tables."""
    return prepare.validate_inputs(call.workspace, call.landing)


def _prepare(call: Call) -> DataFrame:
    """Save the train and test sets."""
    options = {"use_cache": not call.args.no_cache, "strict": call.args.strict}
    return prepare.prepare_dataset(
        call.workspace, call.inputs, call.settings, **options
    )


def _features(call: Call) -> DataFrame:
    """Build the feature table, or with --since bring it up to date."""
    if call.args.since is None:
        return prepare.store_features(call.workspace, call.market, call.settings)
    return prepare.refresh_features(
        call.workspace, call.market, call.settings, call.args.since
    )


def _train(call: Call) -> DataFrame:
    """Fit, register, score and report a model per series on the saved sets."""
    return training.train_and_score(
        call.workspace, call.settings, call.run, call.args.sets
    )


def _experiment(call: Call) -> DataFrame:
    """Cross-validate on the saved sets, keeping every fit."""
    return training.experiment_run(
        call.workspace, call.settings, call.run, call.args.sets
    )


def _challenger(call: Call) -> DataFrame:
    """Learn one random forest for all series on the saved sets."""
    return challenger.nonlinear_challenger(
        call.workspace, call.run, call.args.sets, call.forest
    )


def _promote(call: Call) -> DataFrame:
    """Retrain on the saved sets and deploy the models that beat the registered ones."""
    return serving.promote_models(
        call.workspace, call.settings, call.run, call.args.sets
    )


def _week_ahead(call: Call) -> DataFrame:
    """Prepare, backtest and chart a seven-day horizon."""
    use_cache = not call.args.no_cache
    return training.week_ahead_study(
        call.workspace, call.inputs, call.settings, use_cache=use_cache
    )


def _tune(call: Call) -> DataFrame:
    """Search smoothing windows and lag spacings."""
    return training.tune_windows(call.workspace, call.market, call.settings, call.run)


def _from_downloads(call: Call) -> DataFrame:
    """Prepare and train from the raw CSV and JSON downloads alone."""
    landing = call.landing.verify(
        "fuel_series", "feed_pages", "quote_files", "fx_rates"
    )
    series = landing.read("fuel_series")
    rates = landing.read("fx_rates")
    return downloads.downloads_to_scores(
        call.workspace,
        series,
        landing.pages(),
        landing.files(),
        rates,
        call.settings,
        call.run,
    )


def _weekly_refresh(call: Call) -> DataFrame:
    """Merge fresh downloads into the stored prices, then prepare and train."""
    landing = call.landing.verify("fuel_series", "fuel_feed", "oil_quotes", "fx_rates")
    landed = Market.landed(landing)
    pages = landing.pages()
    files = landing.files()
    return downloads.weekly_refresh(
        call.workspace, landed, pages, files, call.settings, call.run
    )


def _score(call: Call) -> DataFrame:
    """Predict the whole history with each series' newest registered model."""
    features = build_features(call.market, call.settings)
    versions = ModelRegistry(call.workspace).versions()
    return serving.score_with_registry(
        call.workspace, features, versions, call.run.model_name, call.settings
    )


def _evaluate(call: Call) -> DataFrame:
    """Score every registered version on the current holdout, each with its own day settings."""
    return serving.evaluate_registry(call.workspace, call.market, call.settings)


def _serve(call: Call) -> DataFrame:
    """Forecast the coming days with the deployed models, and log the forecasts."""
    return serving.serve_forecasts(
        call.workspace, aggregate_daily_maxima(call.market), call.settings, call.run
    )


def _weekly_cycle(call: Call) -> DataFrame:
    """Retrain, deploy what beats the live models, serve forecasts, then trace and score them."""
    market = Market.landed(call.landing)
    max_mae = call.monitor.max_weekly_mae
    return cycle.weekly_cycle(call.workspace, market, call.settings, call.run, max_mae)


def _store_feed(call: Call) -> DataFrame:
    """Store the feed pages' records with whatever members they have."""
    pages = call.landing.pages()
    metadata = call.landing.read("feed_metadata")
    return downloads.store_feed_records(call.workspace, pages, metadata, call.run)


def _forecast(call: Call) -> DataFrame:
    """Publish forecasts for the days after the last published Sunday."""
    return serving.publish_forecasts(call.workspace, call.market, call.settings)


def _monitor(call: Call) -> DataFrame:
    """Write the dashboard's tables and each series' status."""
    return monitoring.write_monitoring_report(
        call.workspace, call.landing, call.settings, call.monitor
    )


def _stream(call: Call) -> DataFrame:
    """Run a streaming job until it has caught up, or with --every until it is stopped."""
    extras = {
        FeatureUpdates: [call.settings],
        Retraining: [call.settings, call.run],
        PerformanceAlerts: [call.monitor.max_weekly_mae],
    }
    kind = next(kind for kind in STREAMING_JOBS if kind.name == call.args.name)
    job = kind(call.workspace, call.landing, *extras.get(kind, []))
    job.start(call.args.every, call.args.files_per_batch).awaitTermination()
    return job.result()


def _show(call: Call) -> DataFrame:
    """Print the first rows of a table in the workspace."""
    return call.workspace.read(call.args.table)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "pumpcast", description="Forecast daily pump prices on Spark."
    )
    jobs = parser.add_subparsers(required=True, metavar="job")

    def add(job: Callable[[Call], DataFrame]) -> argparse.ArgumentParser:
        name = job.__name__.strip("_").replace("_", "-")
        command = jobs.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        option = command.add_argument
        option(
            "--workspace", required=True, help="folder of the tables that jobs write"
        )
        option("--landing", help="folder of the landed tables")
        option(
            "--as-of", type=date.fromisoformat, help="date of the run; today by default"
        )
        option(
            "--run-key", help="name of the run; give it again to resume a stopped run"
        )
        option(
            "--config", help=f"TOML file with any of the sections {', '.join(SECTIONS)}"
        )
        option("--set", action="append", default=[], help="one more line of TOML")
        return command

    def add_with_inputs(job: Callable[[Call], DataFrame]) -> argparse.ArgumentParser:
        command = add(job)
        for name in INPUT_PATHS:
            command.add_argument(
                f"--{name}", help=f"path of the {name}, if not in the landing folder"
            )
        return command

    for job in (
        _adopt,
        _validate,
        _store_feed,
        _from_downloads,
        _weekly_refresh,
        _weekly_cycle,
        _monitor,
    ):
        add(job)
    for job in (_train, _experiment, _challenger, _promote):
        add(job).add_argument(
            "--sets", default=SPLITS_TABLE, help="table of the saved sets"
        )
    for job in (_tune, _score, _evaluate, _serve, _forecast):
        add_with_inputs(job)
    preparing, studying, refreshing = map(
        add_with_inputs, (_prepare, _week_ahead, _features)
    )
    preparing.add_argument(
        "--strict", action="store_true", help="fail on unreadable dates"
    )
    for command in (preparing, studying):
        command.add_argument(
            "--no-cache", action="store_true", help="reload the feed's snapshot"
        )
    refreshing.add_argument(
        "--since", type=date.fromisoformat, help="day of the last refresh"
    )
    add(_show).add_argument("table", help="its name, such as tracking/scores")
    streaming = add(_stream)
    streaming.add_argument("name", choices=[kind.name for kind in STREAMING_JOBS])
    streaming.add_argument(
        "--every", help="interval between batches, such as '10 minutes'"
    )
    streaming.add_argument(
        "--files-per-batch", type=int, help="most files of a table in one batch"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pumpcast").setLevel(logging.INFO)
    args.job(Call(args)).show()
