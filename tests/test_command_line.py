"""Tests for the command-line interface and settings loading."""

from __future__ import annotations

from pathlib import Path

import pytest

from product_signals.cli import JOBS, main
from product_signals.settings import DEFAULTS, ReadinessRules, Settings, load_settings
from product_signals.sources.schemas import READINESS
from tests.support import CUTOFF, ago, assert_rows_equal, write_tables


def test_example_settings_match_defaults():
    assert (
        load_settings(Path(__file__).parents[1] / "settings.example.toml") == DEFAULTS
    )


def test_yaml_settings_leave_omitted_readiness_rules_unset(tmp_path):
    pytest.importorskip("yaml")
    path = tmp_path / "settings.yaml"
    path.write_text(
        "readiness:\n  min_images: 5\nrisk:\n  stress:\n    cpc_up: 2\nthresholds:\n"
    )
    settings = load_settings(path)
    assert settings.readiness == ReadinessRules(5, None, None)
    assert (settings.stress.cpc_up, settings.thresholds) == (2, DEFAULTS.thresholds)


@pytest.mark.parametrize(
    "config",
    [
        {"treshold": {}},
        {"readiness": {"min_image": 3}},
        {"risk": {"stres": {}}},
        {"thresholds": {"unit_margin_min": "8"}},
        {"thresholds": {"unit_margin_min": None}},
        {"append_history": "no"},
    ],
)
def test_settings_reject_unknown_keys_and_invalid_types(config):
    with pytest.raises(ValueError, match="setting"):
        Settings.from_mapping(config)


def test_report_applies_cutoff_and_config_and_writes_output(spark, tmp_path):
    audits = [("p", ago(5), 3, False, 0.5, 0.5), ("p", CUTOFF, 0, False, 0.5, 0.5)]
    data_dir = write_tables(tmp_path / "in", {READINESS: audits})
    (tmp_path / "settings.toml").write_text("[readiness]\nmin_images = 3\n")
    options = [
        "--output",
        f"{tmp_path}/out",
        "--cutoff",
        str(ago(1)),
        "--config",
        f"{tmp_path}/settings.toml",
    ]
    assert main(["listing_readiness", "--data", data_dir, *options]) == 0
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/listing_readiness.parquet"),
        [("p", True, None, None, None, 0.0)],
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
