"""End-to-end CLI tests that run multi-job pipelines."""

import pytest

from skygauge import cli
from skygauge.plans.catalog import create_temp_namespace
from skygauge.plans.responses_sql import PUBLISHED_TREND_SQL
from skygauge.plans.search_sql import RECENT_DOCUMENTS_SQL
from skygauge.sources.tables import table_path
from skygauge.streaming.live_sql import ERROR_RATES_SQL
from tests.building import START, make_document, write_tables
from tests.comparing import assert_matches_sql


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a CLI command with keyword options and returns its stdout."""

    def run_command(command: str, **options: str) -> str:
        arguments = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        cli.main([command, *arguments], spark)
        return capsys.readouterr().out

    return run_command


def test_pipeline_from_api_responses_to_trend_report(spark, run, folder, odd_dir):
    topic, replay_topic, stores_dir = (
        f"{folder}/{name}" for name in ("topic", "paced", "stores")
    )
    assert "skipped_responses=6" in run("publish", data_dir=odd_dir, topic=topic)
    run(
        "replay",
        topic=topic,
        target=replay_topic,
        checkpoint=f"{folder}/c",
        batch_limit="30",
        pause="0",
    )
    run("fan-out", topic=replay_topic, folder=stores_dir)
    run(
        "report",
        name="daily_temperature_trend",
        data_dir=stores_dir,
        output=f"{folder}/chart",
    )
    assert_matches_sql(
        spark.read.parquet(f"{folder}/chart"), PUBLISHED_TREND_SQL, odd_dir
    )


def test_stores_are_loaded_then_repaired(run, folder, odd_dir):
    topic = table_path(odd_dir, "weather_messages")
    assert "index_error" in run(
        "index-topic", topic=topic, folder=folder, checkpoint=f"{folder}/a"
    )
    run("load-topic", topic=topic, folder=folder, checkpoint=f"{folder}/b")
    assert not run("recover", folder=folder).startswith("0 ")
    assert not run("restore", data_dir=odd_dir, folder=folder).startswith("0 ")
    assert "only_table" in run(
        "report", name="reconcile_index_and_table", data_dir=folder
    )
    assert "table" in run("heal", folder=folder)
    run("merge-commits", folder=folder)
    assert "table" not in run("heal", folder=folder)


def test_catalog_index_lifecycle(spark, run, odd_dir):
    namespace, folder = create_temp_namespace(spark)
    index_table = f"{namespace}.readings"
    run("recreate-index", data_dir=odd_dir, table=index_table, folder=folder)
    assert "integer" in run("mapping", table=index_table)
    assert "readings" in run("stores", namespace=namespace)
    run("drop-store", table=index_table)
    assert "readings" not in run("stores", namespace=namespace)


def test_live_command_writes_view_output(spark, run, folder, odd_dir):
    topic = table_path(odd_dir, "weather_messages")
    run("live", view="error-rates", topic=topic, folder=folder, output=f"{folder}/out")
    assert_matches_sql(spark.read.parquet(f"{folder}/out"), ERROR_RATES_SQL, odd_dir)


def test_report_as_of_defaults_to_current_time(spark, run, folder, odd_dir):
    report_options = {"name": "last_30_days_search", "data_dir": odd_dir}
    run("report", **report_options, output=f"{folder}/now")
    run(
        "report",
        **report_options,
        output=f"{folder}/then",
        as_of="2023-12-31T01:00+02:00",
    )
    assert spark.read.parquet(f"{folder}/now").count() == 0
    assert_matches_sql(
        spark.read.parquet(f"{folder}/then"), RECENT_DOCUMENTS_SQL, odd_dir
    )


@pytest.mark.parametrize(
    ("options", "column", "expected"),
    [
        ("temperature_range_search --limits -3 1.5", "temperature_2m", [-3, 1.5]),
        ("temperature_histogram --width 2.5", "bucket", [-5, -2.5, 0, 2.5]),
        ("preview_documents --size 2", "doc_id", [0, 1]),
        (
            'run_user_searches --searches {"name":"cold","measure":"temperature_2m","high":0}',
            "value",
            [-5, -3],
        ),
    ],
)
def test_report_accepts_custom_search_parameters(
    spark, folder, options, column, expected
):
    documents = [
        make_document(n, 1, START, temperature_2m=t) for n, t in enumerate([-3, 1.5, 4])
    ]
    data_dir = write_tables(folder, weather_docs=documents)
    output = f"{folder}/out"
    path_args = ["--data-dir", data_dir, "--output", output]
    cli.main(["report", *path_args, "--name", *options.split()], spark)
    assert (
        sorted(row[column] for row in spark.read.parquet(output).collect()) == expected
    )


def test_error_names_unsupported_report_option(run, odd_dir, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("report", name="count_documents", data_dir=odd_dir, size="3")
    assert "takes no --size" in capsys.readouterr().err


def test_error_names_missing_option(run, capsys):
    with pytest.raises(SystemExit):
        run("extract", folder="somewhere")
    assert "--data-dir" in capsys.readouterr().err


def test_error_names_missing_table(run, folder, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("report", name="count_documents", data_dir=folder)
    assert "weather_docs.parquet" in capsys.readouterr().err
