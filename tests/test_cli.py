"""End-to-end CLI tests, from argument parsing to output tables."""

import pytest

from motionlake.cli import build_parser, main
from motionlake.commands import COMMANDS, LOG_JOBS, READING_JOBS
from motionlake.plans.catalogue import all_queries
from motionlake.plans.sql import load_expected_sql
from motionlake.sources.database import in_memory_url
from motionlake.sources.versioned_table import VersionedTable
from tests.builders import make_payload_reading, make_upload
from tests.compare import assert_same_rows, run_sql

UPLOADS_ARGS = "--uploads IN/device_uploads.parquet"
TOPIC_ARGS = "--topic IN/topic_records.parquet --checkpoint OUT/c"
READINGS_ARGS = "--readings IN/sensor_readings.parquet"
CHANGELOG_ARGS = "--changelog IN/sensor_metrics.parquet"


@pytest.fixture
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def run(spark, small_dir, tmp_path):
    """Run a CLI command, expanding IN/ to the input directory and OUT/ to a temporary one."""

    def run_command(line):
        args = [arg.replace("IN/", f"{small_dir}/") for arg in line.split()]
        main([arg.replace("OUT/", f"{tmp_path}/") for arg in args])

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    def read_table(name):
        table = VersionedTable(spark, str(tmp_path / name))
        return table.read() if table.exists() else spark.read.parquet(table.path)

    return read_table


@pytest.fixture
def expected(small_dir):
    return lambda name: run_sql(load_expected_sql(all_queries()[name]), small_dir)


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.__name__)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_ingest_to_dashboard_via_file_topic_and_jdbc_changelog(
    spark, run, stored, expected
):
    database = f"{in_memory_url(spark)}#live_metrics"
    run(f"ingest {UPLOADS_ARGS} --topic OUT/t --quarantine OUT/q --checkpoint OUT/a")
    run(f"metrics --topic OUT/t --changelog {database} --checkpoint OUT/b")
    run(f"dashboard --changelog {database} --feed OUT/feed")
    assert_same_rows(stored("feed"), expected("uploads_to_dashboard"))


def test_missing_checkpoint_exits_with_recovery_hint(run):
    command = "metrics --topic IN/topic_records.parquet --changelog OUT/t --checkpoint"
    run(f"{command} OUT/lost")
    with pytest.raises(SystemExit, match="restore the checkpoint"):
        run(f"{command} OUT/new")


def test_chain_runs_full_pipeline(run, stored, expected):
    run("chain --uploads IN/device_uploads.parquet --folder OUT/chain")
    assert_same_rows(stored("chain/feed"), expected("uploads_to_dashboard"))


def test_chain_and_serve_accept_jdbc_options(spark, run, stored, expected):
    url = in_memory_url(spark)
    options = (
        "driver=org.apache.derby.iapi.jdbc.AutoloadedDriver&batchsize=7&connections=2"
    )
    run(f"chain {UPLOADS_ARGS} --folder OUT/chain --changelog {url}#chained?{options}")
    assert_same_rows(stored("chain/feed"), expected("uploads_to_dashboard"))
    run(f"serve {UPLOADS_ARGS} --folder OUT/served --database {url}#served?{options}")
    served_df = stored("served/refreshes").select(stored("chain/feed").columns)
    assert_same_rows(served_df, expected("uploads_to_dashboard"))
    assert_same_rows(spark.read.jdbc(url, "served"), spark.read.jdbc(url, "chained"))


def test_curate_and_erase(run, stored, expected):
    run(f"curate {READINGS_ARGS} --channels IN/sensor_channels.parquet --folder OUT/c")
    n_rows = stored("c/clean").count() + stored("c/quarantine").count()
    assert n_rows == len(expected("curate_reading_archive"))
    first, second = stored("c/clean").select("device_id").dropna().distinct().take(2)
    run(
        f"erase {READINGS_ARGS} --labels IN/session_labels.parquet --folder OUT/e --devices {first[0]}"
    )
    with pytest.raises(SystemExit, match="delete what earlier runs wrote"):
        run(f"erase --folder OUT/e --devices {second[0]} unknown")
    assert not {first, second} & set(stored("e/readings").select("device_id").collect())


def test_chain_ingests_json_files_incrementally(run, stored, tmp_path):
    def make_body(x):
        return make_upload(0, make_payload_reading(1, x=x), deviceId='a "quoted" id')[
            "body"
        ]

    def ingest_and_get_mean(files):
        for name, text in files.items():
            (tmp_path / "exports" / name).write_text(text)
        run("chain --json --uploads OUT/exports --folder OUT/chain")
        return stored("chain/feed").filter("series = 'X'").first().value

    (tmp_path / "exports").mkdir()
    # The truncated JSON documents are synthetic test data.
    lines = f"{make_body(1)}\r\n\n{make_body(1)}\n{make_body(9)[:-1]}\n"
    assert (
        ingest_and_get_mean(
            {"a.jsonl": lines, "b.json": f"[\n{make_body(2)},\n{make_body(4)}\n]"}
        )
        == 2
    )
    assert (
        ingest_and_get_mean(
            {"c d.json": make_body(7), "cut.json": f"[{make_body(9)}", "e.json": ""}
        )
        == 3
    )
    assert [row.verdict for row in stored("chain/quarantine").collect()] == [
        "malformed"
    ] * 2


def test_dashboard_reads_existing_changelog(run, stored, expected):
    run("dashboard --changelog IN/sensor_metrics.parquet --feed OUT/feed")
    assert_same_rows(stored("feed"), expected("dashboard_feed"))


def test_backfill_respects_date_range(run, stored, expected):
    all_rows = expected("backfill_sensor_metrics").to_pylist()
    day = sorted(row["metric_date"] for row in all_rows)[len(all_rows) // 2]
    date_args = f"--first-date {day} --last-date {day}"
    run(f"backfill --readings IN/sensor_readings.parquet --table OUT/t {date_args}")
    assert_same_rows(
        stored("t"), [row for row in all_rows if row["metric_date"] == day]
    )


def test_validate_writes_verdicts_and_rejects_idempotently(run, stored, expected):
    for _ in range(2):
        run(f"validate {UPLOADS_ARGS} --folder OUT/v")
    assert_same_rows(stored("v/verdicts"), expected("validate_uploads"))
    assert_same_rows(stored("v/rejected"), expected("rejected_uploads"))


def test_replaced_feed_is_listed_as_superseded(run, capsys):
    for _ in range(2):
        run(f"dashboard {CHANGELOG_ARGS} --feed OUT/feed")
    run("superseded --table OUT/feed")
    assert [line.rpartition("/")[2] for line in capsys.readouterr().out.split()] == [
        "version=1"
    ]


def test_load_exports_records_source_file(run, stored, tmp_path):
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "one.json").write_text(make_upload(0)["body"])
    run("load-exports --folder OUT/exports --output OUT/t")
    assert stored("t/load-0/messages").first().source_file == "one.json"


def test_train_and_score_activity(run, stored):
    run(
        f"train-activity {READINGS_ARGS} --labels IN/session_labels.parquet --folder OUT/m"
    )
    run(
        f"score-activity {READINGS_ARGS} --model OUT/m/model.json --table OUT/t --checkpoint OUT/c"
    )
    assert stored("t").first().predicted


@pytest.mark.parametrize(
    "line, extras",
    [
        (f"learn-motion --job anomalies {READINGS_ARGS}", []),
        (f"forecast {CHANGELOG_ARGS} --test-from 2025-03-08", ["report"]),
    ],
)
def test_training_saves_model_alongside_results(run, stored, tmp_path, line, extras):
    run(f"{line} --folder OUT/m")
    output_names = {path.name for path in (tmp_path / "m").glob("[!.]*")}
    assert output_names == {"model.json", "results", *extras}
    assert stored("m/results").count() > 0


def test_application_metrics(spark, run, expected):
    run(
        "application-metrics --requests IN/request_log.parquet --target OUT/f --table health"
    )
    assert_same_rows(spark.table("health"), expected("rebuild_application_metrics"))


def test_application_metrics_overwrite_jdbc_table(spark, run, expected):
    url = in_memory_url(spark)
    spark.range(3).write.jdbc(url, "application_metrics")
    for _ in range(2):
        run(f"application-metrics --requests IN/request_log.parquet --target {url}")
    stored_df = spark.read.jdbc(url, "application_metrics")
    assert_same_rows(stored_df, expected("rebuild_application_metrics"))
    assert dict(stored_df.dtypes)["error_rate"] == "decimal(5,2)"


@pytest.mark.parametrize(
    "job, name",
    [
        ("bursts", "stream_device_bursts"),
        ("latest-state", "stream_latest_device_state"),
        ("silences", "stream_silent_sensors"),
    ],
)
def test_show_exports_job_result(run, stored, expected, job, name):
    run(f"follow-readings --job {job} {READINGS_ARGS} --checkpoint OUT/c --table OUT/t")
    run(f"show --job {job} --table OUT/t --output OUT/result")
    assert_same_rows(stored("result"), expected(name))


def test_show_prints_parquet_table(run, capsys):
    run("show --table IN/sensor_channels.parquet")
    assert "gyroscope" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line",
    [
        *[
            f"follow-log --job {job} {TOPIC_ARGS} --table"
            for job in LOG_JOBS
            if job != "messages"
        ],
        *[
            f"follow-readings --job {job} {READINGS_ARGS} --checkpoint OUT/c --table"
            for job in READING_JOBS
        ],
        f"range-alerts {READINGS_ARGS} --channels IN/sensor_channels.parquet --checkpoint OUT/c --table",
        f"bounded-metrics {TOPIC_ARGS} --set-aside OUT/aside --lateness-seconds 5 --changelog",
        f"replay {TOPIC_ARGS} --table OUT/current --report",
        f"compact {CHANGELOG_ARGS} --table",
        f"merge {READINGS_ARGS} {CHANGELOG_ARGS} --table",
        f"rollup {READINGS_ARGS} --table",
        f"count-devices {READINGS_ARGS} --increment monday --table",
        f"calibrate {READINGS_ARGS} --table",
        f"expire {CHANGELOG_ARGS} --keep-days 1 --table",
        "query --name step_counts --data IN/. --output",
    ],
)
def test_command_writes_rows(run, stored, line):
    run(f"{line} OUT/result")
    assert stored("result").count() > 0
