"""Test the command-line interface and its documentation in the README."""

import re
from dataclasses import fields
from pathlib import Path

import pytest

from tests.fleets import NOW, make_project, make_server, make_task, volume
from tests.support import index_by_key, values
from volkeeper import Settings
from volkeeper import __main__ as command_line
from volkeeper.jobs import JOBS
from volkeeper.schemas import QUEUE
from volkeeper.sources.store import Store

README = Path(__file__).parents[1] / "README.md"


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)


def test_job_uses_config_time_and_directory_options(spark, fleet, out, tmp_path):
    data_dir = fleet(
        cloud_projects=[make_project()],
        cloud_servers=[make_server(metadata={})],
        cloud_volumes=[volume()],
    )
    config_path = tmp_path / "service.conf"
    result_dir = str(tmp_path / "result")
    config_path.write_text("[conductor]\nfull_backup_depth = 4\n")
    options = [
        "--out",
        out,
        "--config",
        str(config_path),
        "--now",
        "2024-03-31T13:00+01:00",
    ]
    command_line.main(["backup_plan", data_dir, *options, "--result", result_dir])
    assert values(spark.read.parquet(result_dir), "volume_id") == ["v"]
    assert index_by_key(Store(spark, out).read(QUEUE), "volume_id", "created_at") == {
        "v": NOW
    }


def test_invalid_config_exits_before_writing_output(hostile, out, tmp_path, capsys):
    config_path = tmp_path / "service.conf"
    config_path.write_text("[conductor]\nretention_time = 3m\n")
    with pytest.raises(SystemExit):
        command_line.main(
            ["retention_cycle", hostile, "--out", out, "--config", str(config_path)]
        )
    assert "'3m' is not a duration" in capsys.readouterr().err
    assert not Path(out).exists()


def test_list_rows_filters_sorts_and_paginates(spark, fleet, tmp_path):
    data_dir = fleet(queue_data=[make_task(n, n % 5) for n in range(20)])
    result_dir = str(tmp_path / "result")
    options = [
        "--table",
        QUEUE,
        "--filter",
        '{"backup_status__gte": 3}',
        "--sort-dir",
        "desc",
    ]
    pagination_options = [
        "--marker",
        '{"id": 18}',
        "--size",
        "3",
        "--result",
        result_dir,
    ]
    command_line.main(["list_rows", data_dir, *options, *pagination_options])
    assert index_by_key(spark.read.parquet(result_dir), "position", "id") == {
        1: 14,
        2: 13,
        3: 9,
    }


@pytest.mark.parametrize("name", [*JOBS, "serve"])
def test_every_job_has_help_and_is_in_readme(capsys, name):
    with pytest.raises(SystemExit, match="0"):
        command_line.main([name, "--help"])
    assert f"volkeeper {name}" in capsys.readouterr().out
    assert re.search(rf"\b{name}\b", README.read_text(encoding="utf-8"))


def test_readme_documents_default_settings(tmp_path):
    readme_config = tmp_path / "shown.conf"
    empty_config = tmp_path / "blank.conf"
    readme_config.write_text(
        re.search("```ini(.*?)```", README.read_text(encoding="utf-8"), re.S)[1]
    )
    empty_config.touch()
    assert Settings.from_file(str(readme_config)) == Settings.from_file(
        str(empty_config)
    )
    assert all(
        f"\n{field.name} =" in readme_config.read_text() for field in fields(Settings)
    )
