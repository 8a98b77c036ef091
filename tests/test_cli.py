"""Tests for the command-line interface."""

import inspect
import json
import re
from datetime import date, datetime
from pathlib import Path

import pytest

from loadwright import cli
from loadwright.errors import ConfigurationError
from loadwright.operators.text_records import TextQualityLimits
from loadwright.plans import all_jobs, crm, policies, privacy
from loadwright.tasks import TASKS

REPO_ROOT = Path(__file__).parents[1]


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_list_and_describe(capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        all_jobs()
    )
    assert cli.main(["describe", "retention_expiry"]) == 0
    assert "retention_days = 90" in capsys.readouterr().out


def test_run_with_rules_from_config_file(spark, small, tmp_path, out):
    config_path = tmp_path / "rules.json"
    config_path.write_text(
        json.dumps(
            {"rules": [{"name": "has_fax", "type": "not_null", "columns": ["fax"]}]}
        )
    )
    command = [
        "run",
        "contact_quality_suite",
        "--tables",
        small.path,
        "--config",
        str(config_path),
    ]
    assert cli.main([*command, "--result", str(out)]) == 0
    assert [
        (row.rule_name, row.passed) for row in spark.read.parquet(str(out)).collect()
    ] == [("has_fax", False)]
    assert cli.main([*command, "--set", "fail_on_error=true"]) == 1
    assert cli.main([*command, "--set", "treshold=1"]) == 2


def test_settings_are_coerced_to_job_parameter_types():
    settings = {
        "run_date": "2024-02-01",
        "as_of": date(2024, 3, 1),
        "limits": {"min_records": 5},
    }
    assert cli.build_job_arguments(policies.policy_history_text_load, settings) == {
        "run_date": date(2024, 2, 1),
        "as_of": datetime(2024, 3, 1),
        "limits": TextQualityLimits(min_records=5),
    }


def test_task_runs_from_yaml_config_and_reports_missing_settings(tmp_path, out, capsys):
    config_path = tmp_path / "export.yaml"
    config_path.write_text(
        "source: {source_type: sql, location: SELECT * FROM range(3)}\nfile_format: csv\n"
    )
    assert cli.main(["run", "export", "--config", str(config_path)]) == 2
    assert "needs the settings ['target']" in capsys.readouterr().err
    assert (
        cli.main(
            ["run", "export", "--config", str(config_path), "--set", f"target={out}"]
        )
        == 0
    )
    assert cli.main(["run", "retention_expiry"]) == 2


def test_settings_resolve_import_paths_and_reject_secret_keys():
    settings = {"sender": "loadwright.plans.crm.uploads:dry_run_sender"}
    assert cli.build_job_arguments(crm.crm_batched_upload, settings) == {
        "sender": crm.uploads.dry_run_sender
    }
    with pytest.raises(ConfigurationError, match="environment"):
        cli.build_job_arguments(
            privacy.column_protection, {"key": "made up for the test"}
        )


@pytest.mark.parametrize(
    "example", sorted((REPO_ROOT / "examples").iterdir()), ids=lambda path: path.stem
)
def test_example_configs_run(small, tmp_path, out, example):
    paths = {
        "tables": small.path,
        "source": f"{small.path}/crm_contacts.parquet",
        "target": out,
        "stage": out,
    }
    parameters = inspect.signature({**all_jobs(), **TASKS}[example.stem]).parameters
    overrides = [
        f"--set={name}={path}" for name, path in paths.items() if name in parameters
    ]
    assert (
        cli.main(
            [
                "run",
                example.stem,
                f"--config={example}",
                f"--result={tmp_path}/result",
                *overrides,
            ]
        )
        == 0
    )


def test_docs_list_every_job_and_task():
    documented_names = re.findall(
        r"^\| `(\w+)`", (REPO_ROOT / "docs" / "jobs.md").read_text(), re.MULTILINE
    )
    assert documented_names == [*all_jobs(), *TASKS]
