import pytest

from clicksieve import Settings, cli
from clicksieve.schemas import ACTIVITY
from clicksieve.streaming.ingest import EventCleaner
from tests.building import create_data_dir, session, write_rows
from tests.comparing import assert_same_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_list_prints_jobs_with_descriptions(capsys):
    cli.main(["list"])
    stdout = capsys.readouterr().out
    assert "run flag_bots_by_rules\n    Which subscribers" in stdout
    assert "stream verdicts" in stdout
    assert "publish_" not in stdout


def test_run_loads_settings_from_file(tmp_path, output):
    data_dir = create_data_dir(
        tmp_path, activity_raw=session(1, "A", opens=[0], clicks=[60, 90])
    )
    (tmp_path / "strict.toml").write_text("[thresholds]\nmax_clicks_per_session = 1\n")
    path_args = ["--data", data_dir, "--output", output.folder.path]
    cli.main(
        [
            "run",
            "flag_bots_by_rules",
            *path_args,
            "--settings",
            str(tmp_path / "strict.toml"),
        ]
    )
    assert_same_rows(
        output.load_table("results/flag_bots_by_rules").select("rule_bot"), [(1,)]
    )


def test_stream_processes_available_data_and_exits(tmp_path, output):
    write_rows(
        tmp_path / "landing" / "0.parquet", ACTIVITY, session(1, "A", opens=[0, 1])
    )
    path_args = ["--landing", str(tmp_path / "landing"), "--output", output.folder.path]
    cli.main(["stream", "events", *path_args])
    assert EventCleaner(output).current().count() == 2


def test_missing_input_exits_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "clean_subscribers", "--data", str(tmp_path)])
    assert (
        "neither subscribers_raw.parquet nor subscribers_raw.csv"
        in capsys.readouterr().err
    )


@pytest.mark.parametrize(
    "values", [{"test_share": 1}, {"quotas": {}}, {"trees": 0}], ids=str
)
def test_rejects_invalid_settings(values):
    with pytest.raises(ValueError):
        Settings.from_mapping(values)
