from candlemill.cli import main
from candlemill.jobs.adjustments import IGNORED_SCHEMA
from candlemill.jobs.features import read_export
from candlemill.plans.adjustments import reconcile_splits_with_prices
from candlemill.sources.files import scan_json, scan_parquet
from tests.support.spark import NAN, day, values
from tests.support.worked import action, assert_rows, series, write_tables


def test_adjust_job_is_idempotent(spark, folder):
    valid_actions = [
        (3, "split", 9),
        (3, "split", 2),
        (3, "payout", 25),
        (6, "payout", 3),
    ]
    ignored_actions = [
        (1, "payout", 1),
        (2, "payout", 80),
        (2, "split", 5),
        (2, "split", None),
    ]
    ignored_actions += [(4, "split", NAN), (4, "Split", 2), (7, "split", 2)]
    tables = {
        "traded_bars": series("A", [80, 100, 40, 0, 30]),
        "corporate_actions": [
            action("A", *row) for row in valid_actions + ignored_actions
        ],
    }
    write_tables(folder(""), tables)
    paths = {"store": "traded_bars.parquet", "actions": "corporate_actions.parquet"}
    paths |= {name: name for name in ("output", "features", "reports")}
    for _ in range(2):
        main(
            [
                "adjust",
                f"--today={day(6)}",
                *(f"--{k}={folder(v)}" for k, v in paths.items()),
            ]
        )

    assert_rows(
        scan_parquet(spark, folder("output")).select(
            "date", "close", "volume", "price_factor"
        ),
        [
            (day(1), 27.0, 200, 0.3375),
            (day(2), 33.75, 200, 0.3375),
            (day(3), 36.0, 100, 0.9),
            (day(5), 27.0, 100, 0.9),
        ],
    )
    assert values(read_export(spark, folder("features")), "lag_1") == [
        None,
        27,
        33.75,
        36,
    ]
    expected_reasons = "no_earlier_bar not_below_price withdrawn bad_value other_kind not_yet_due".split()
    report_df = scan_json(spark, folder("reports"), IGNORED_SCHEMA)
    assert values(report_df, "reason", order="action_id") == expected_reasons


def test_split_reconciliation_ignores_price_spikes(run_on):
    closes = {
        "OK": [100, None, None, 25],
        "SLIP": [100, 1000, 50, 50],
        "FLAT": [10, 10, 14, 20],
    }
    splits = [
        ("OK", 1, 3),
        ("OK", 2, 2),
        ("OK", 4, 2),
        ("OK", 5, 3),
        ("SLIP", 3, 2),
        ("FLAT", 2, 2),
    ]
    result_df = run_on(
        reconcile_splits_with_prices,
        traded_bars=[
            row for symbol in closes for row in series(symbol, closes[symbol])
        ],
        corporate_actions=[
            action(symbol, day_number, "split", ratio)
            for symbol, day_number, ratio in splits
        ],
    )
    assert_rows(
        result_df,
        [
            ("FLAT", day(2), day(1), 1, 1, 2, "split_mismatch"),
            ("FLAT", day(4), day(3), 0.7, 0, 1, "unexplained_jump"),
            ("OK", day(4), day(1), 4, 2, 4, "confirmed_split"),
            ("SLIP", day(3), day(1), 2, 1, 2, "confirmed_split"),
        ],
    )
