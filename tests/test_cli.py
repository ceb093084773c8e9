import json
import shlex
import shutil

import pytest

from candlemill.cli import main
from candlemill.jobs.exports import EXPORT_DATASETS
from candlemill.sources.bar_store import BarStore
from candlemill.sources.files import scan_parquet
from candlemill.sources.tables import table_path
from candlemill.streaming.bars import LatestCloses
from candlemill.streaming.monitoring import ForecastOutcomes
from tests.support.spark import day, feed, collect_sorted_tuples


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that expands ``~`` to a temporary directory and captures stdout."""

    def run_command(line):
        main([arg.replace("~", str(tmp_path)) for arg in shlex.split(line)])
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_ingestion_to_prediction_and_forecast_lookups(
    spark, run, folder
):
    quotes = [("A", str(day(offset)), 1234.5) for offset in range(-20, 6)]
    feed(spark, quotes).write.parquet(folder("quotes"))
    store_args = "--store ~/store --store-format json --store-option compression=gzip"
    model_args = "--model ~/model --cutoff 2023-12-31"
    run(
        f"ingest --quotes ~/quotes {store_args} --symbols A --today 2024-01-06 --reports ~/reports"
    )
    run(f"export-features {store_args} --output ~/features")
    run(f"train --features ~/features {model_args} --algorithm random_forest --trees 2")
    run(f"retrain --features ~/features {model_args} --trees 1")
    run(f"publish-predictions {store_args} {model_args} --output ~/scored")
    run(
        "publish-forecasts --predictions ~/scored --model ~/model --output ~/ahead --days 2"
    )

    prediction = json.loads(
        run("prediction --predictions ~/scored --symbol A --date 2024-01-05")
    )
    assert prediction == {
        "symbol": "A",
        "predicted_close": "1,234.500",
        "real_close": "1,234.500",
    }
    forecast = json.loads(
        run("forecast --forecasts ~/ahead --symbol A --date 2024-01-07")
    )
    assert forecast == {"symbol": "A", "date": "2024-01-07", "predicted_close": 1234.5}
    with pytest.raises(SystemExit, match="Nothing is published"):
        run("forecast --forecasts ~/ahead --symbol A --date 2024-01-08")

    run("export --from-predictions ~/scored --from-forecasts ~/ahead --output ~/export")
    row_counts = [
        spark.read.json(folder(f"export/{name}")).count() for name in EXPORT_DATASETS
    ]
    assert row_counts == [5, 2, 10]


def test_store_maintenance_commands(spark, tables, run, folder):
    quotes = [("A", "2024-01-03", 1.0), ("A", "2024-01-02", 2.0, "2024-01-05")]
    feed(spark, [*quotes, ("A", "2024-01-03", 3.0, "2024-01-05")]).write.parquet(
        folder("quotes")
    )
    io_args = "--quotes ~/quotes --store ~/store"
    run(
        f"scheduled-ingest {io_args} --symbols A --run-time 2024-01-04T08:43 --reports ~/reports"
    )
    run(f"backfill {io_args}")
    run(f"merge-corrections {io_args}")
    assert collect_sorted_tuples(BarStore(spark, folder("store")).read(), "close") == [
        (1,),
        (2,),
        (3,),
    ]

    run("compact --store ~/store --output ~/compacted")
    calendar_path = table_path(tables, "trading_days")
    run(f"validate --store ~/store --calendar {calendar_path} --output ~/valid")
    assert collect_sorted_tuples(scan_parquet(spark, folder("compacted")), "close") == [
        (2,),
        (3,),
    ]
    assert collect_sorted_tuples(
        scan_parquet(spark, folder("valid")), "close", "reason"
    )[0] == (1, "superseded")


def test_streaming_commands(spark, tables, run, folder, tmp_path):
    feed(spark, [("HOT", "2024-04-08", 2.0)]).write.parquet(folder("quotes"))
    (tmp_path / "issued").mkdir()
    shutil.copy(table_path(tables, "forecast_log"), folder("issued"))
    run("stream-table --table board --landing ~/quotes --work ~/board")
    run("stream-outcomes --landing ~/issued --quotes ~/quotes --work ~/outcomes")
    assert collect_sorted_tuples(
        LatestCloses(spark, folder("board")).read(), "close"
    ) == [(2,)]
    assert set(
        collect_sorted_tuples(
            ForecastOutcomes(spark, folder("outcomes")).read(), "real_close"
        )
    ) == {(2,)}


def test_runs_predefined_query_by_name(spark, tables, run, folder):
    run(f"query --name scores.regression_metrics --tables {tables} --output ~/metrics")
    metrics_df = scan_parquet(spark, folder("metrics"))
    assert metrics_df.columns == ["model", "scores", "rmse", "mae", "r2"]


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("query --name scores.unknown --tables ~ --output ~/out", "no query"),
        ("export-features --store ~/absent --output ~/out", "no bar store"),
        ("export-features --output ~/out", "Name the bar store"),
        (
            "ingest --quotes ~ --store ~/s --today 2024-01-06 --reports ~/r",
            "--symbols or",
        ),
        (
            "publish-forecasts --predictions ~ --model ~ --output ~/out --days 0",
            "at least one day",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, line, message):
    with pytest.raises(SystemExit, match=message):
        run(line)
