"""CLI tests covering configuration, single-series file inputs and every job on a landing zone."""

from __future__ import annotations

import json
from datetime import date

import pytest

from pumpcast.cli import main, read_config
from pumpcast.config import Settings
from tests.awkward_tables import days, dutch
from tests.support import collect_sorted_rows


def test_overrides_take_precedence_over_config_file(tmp_path):
    config_path = tmp_path / "config.toml"
    config_path.write_text(
        '[settings]\npredict_days = 7\nrolling_days = 3\nfeatures = ["oil"]\n'
    )
    config = read_config(config_path, ["settings.predict_days=21"])
    assert config["settings"] == {
        "predict_days": 21,
        "rolling_days": 3,
        "features": ("oil",),
    }
    with pytest.raises(ValueError, match="unknown section"):
        read_config(None, ["setings.predict_days=21"])


@pytest.mark.parametrize(
    "nonsense", [{"rolling_days": 0}, {"fold_gap": -1}, {"features": ("wind",)}]
)
def test_invalid_settings_are_rejected(nonsense):
    with pytest.raises(ValueError, match=next(iter(nonsense))):
        Settings(date(2023, 9, 20), **nonsense)


def test_single_series_from_csv_and_json_files(workspace, tmp_path):
    oil_prices = {
        day: 70 + day.toordinal() % 23
        for day in days(date(2021, 11, 1), date(2023, 9, 10))
    }
    oil_path, rates_path, feed_path = (
        tmp_path / name for name in ("oil.csv", "rates.csv", "feed.json")
    )
    oil_path.write_text(
        "\ufeffVol.,Close,Date\n"
        + "".join(f'1K,{p},"{d:%b %d, %Y}"\n' for d, p in oil_prices.items())
    )
    rates_path.write_text(
        '\ufeff"Date","Close"\r\n'
        + "".join(f'"{d:%b %d, %Y}","1.25"\r\n' for d in oil_prices)
    )
    records = [
        {"Perioden": dutch(d), "BenzineEuro95_1": p / 1.25 / 32}
        for d, p in oil_prices.items()
    ]
    feed_path.write_text(json.dumps({"value": records}, indent=1))

    common_args = ["--workspace", workspace.root, "--as-of", "2023-09-20"]
    path_args = [
        "--quotes",
        str(oil_path),
        "--rates",
        str(rates_path),
        "--feed",
        str(feed_path),
    ]
    layout_args = ["--set", 'csv.price_column="Close"']
    main(["prepare", *common_args, *path_args, *layout_args, "--strict"])
    main(["forecast", *common_args, *path_args, *layout_args])
    metric_args = ["--set", 'metrics = {mae = "a", mse = "b", r2 = "c"}']
    main(
        [
            "train",
            *common_args,
            "--run-key",
            "first",
            "--set",
            'run.experiment="trial"',
            *metric_args,
        ]
    )

    (scores,) = workspace.read("tracking/scores").collect()
    assert (scores.n_train, scores.n_test, scores.r2) == (597, 14, pytest.approx(1))
    metrics_df = workspace.read("tracking/metrics").select(
        "run_key", "experiment", "metric"
    )
    assert collect_sorted_rows(metrics_df) == [
        ("first", "trial", name) for name in "abc"
    ]
    assert workspace.read("serving/forecasts").count() == 14


def test_custom_layout_is_rejected_by_jobs_that_do_not_support_it(workspace, landing):
    path_args = ["--workspace", workspace.root, "--landing", landing.folder]
    with pytest.raises(SystemExit, match="standard columns"):
        main(["monitor", *path_args, "--set", 'feed.target_column="diesel_2"'])


def test_every_job_runs_in_one_workspace(workspace, landing, capsys):
    tables_by_job = {
        "adopt": "tracking/metrics",
        "validate": "quarantine/faulty_rows",
        "store-feed": "staging/feed_members",
        "from-downloads": "tracking/scores",
        "weekly-refresh": "prices/quote_lines",
        "week-ahead --no-cache": "study/chart",
        "prepare": "prepared/splits",
        "features": "prepared/features",
        "features --since 2023-09-01": "prepared/features",
        "train": "tracking/reports",
        "experiment": "tracking/fits",
        "tune": "tracking/window_search",
        "challenger": "tracking/forests",
        "promote": "serving/deployments",
        "score": "serving/predictions",
        "evaluate": "serving/registry_scores",
        "serve": "serving/served_forecasts",
        "weekly-cycle": "monitoring/served_lineage",
        "forecast": "serving/forecasts",
        "monitor": "monitoring/status",
        "stream performance": "streams/performance/weeks",
        "show tracking/models": "tracking/models",
    }
    common_args = [
        "--workspace",
        workspace.root,
        "--landing",
        landing.folder,
        "--as-of",
        "2023-09-20",
    ]
    for job, table in tables_by_job.items():
        main([*job.split(), *common_args, "--run-key", "one for all"])
        assert not workspace.read(table).isEmpty(), job
    assert "model_version" in capsys.readouterr().out
