import random
from datetime import UTC, date, datetime

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql.functions import col, floor, lit

from candlemill.functions import dates, numbers
from candlemill.functions.statistics import correlation
from candlemill.operators.metrics import regression_metrics
from tests.support.spark import INF, NAN, frame, collect_sorted_tuples, values


def apply(spark, function, dtype, inputs):
    df = frame(spark, list(enumerate(inputs)), f"place int, value {dtype}")
    return values(df.withColumn("result", function("value")), "result", order="place")


def test_parse_date_accepts_only_valid_iso_dates(spark):
    malformed = [
        "2024-1-5",
        "2023-02-29",
        "2024-01-05T",
        " 2024-01-05",
        "2024",
        "NaT",
        "",
        None,
    ]
    parsed = apply(spark, dates.parse_date, "string", ["2024-02-29", *malformed])
    assert parsed == [date(2024, 2, 29)] + [None] * len(malformed)


def test_spark_and_iso_weekday_numbering(spark):
    sunday_and_monday = [date(2024, 4, 14), date(2024, 4, 15)]
    assert apply(spark, dates.day_of_week, "date", sunday_and_monday) == [1, 2]
    assert apply(spark, dates.iso_weekday, "date", sunday_and_monday) == [7, 1]


def test_hour_start_preserves_hour_in_dst_gap(spark):
    gap_times = [datetime(2024, 3, 10, 2, 59, 59, 999999)]
    assert apply(spark, dates.hour_start, "timestamp_ntz", gap_times) == [
        datetime(2024, 3, 10, 2)
    ]


def test_timestamp_ntz_literal_rejects_timezone_aware_datetime(spark):
    with pytest.raises(ValueError, match="no time zone"):
        dates.timestamp_ntz_literal(datetime(2024, 4, 12, tzinfo=UTC))


def test_price_formatting_and_rounding_match_python_floats(spark):
    rng = random.Random(1)
    near_ties = [rng.randrange(-(10**9), 10**9) / 1000 + 0.0005 for _ in range(2000)]
    prices = [
        1234.5678,
        0.0625,
        0.1875,
        0.0,
        0.0005,
        -0.0005,
        -0.0001,
        2.6745,
        *near_ties,
    ]
    prices += [123456789012345.67, -1e15 - 0.125, 2.0**43 - 2.0**-10, 2.0**62 + 1024]
    prices += [
        rng.uniform(-1, 1) * 10**digits for digits in range(9, 19) for _ in range(200)
    ]
    assert apply(spark, numbers.format_price, "double", prices) == [
        f"{p:,.3f}" for p in prices
    ]
    assert apply(spark, numbers.round_price, "double", prices) == [
        round(p, 3) for p in prices
    ]


def test_float32_price_is_formatted_like_double(spark):
    assert apply(spark, numbers.format_price, "float", [118.98, None]) == [
        "118.980",
        None,
    ]


def test_is_finite_excludes_null_nan_and_infinities(spark):
    result = apply(
        spark, numbers.is_finite, "double", [0.0, -1e308, None, NAN, INF, -INF]
    )
    assert result == [True, True, False, False, False, False]


def test_random_samples_are_uniform_and_uncorrelated(spark):
    samples_df = spark.range(20_000).select(
        numbers.deterministic_uniform(1, "id").alias("draw"),
        numbers.deterministic_uniform(1, col("id") + 1).alias("next_key"),
        numbers.deterministic_uniform(2, "id").alias("next_seed"),
    )
    bucket_counts = collect_sorted_tuples(
        samples_df.groupBy(floor(col("draw") * 10)).count()
    )
    assert bucket_counts == [
        (bucket, pytest.approx(2000, abs=200)) for bucket in range(10)
    ]
    corrs = samples_df.agg(
        correlation("draw", "next_key"), correlation("draw", "next_seed")
    ).first()
    assert max(map(abs, corrs)) < 0.03


def test_correlation_with_a_constant_is_null(spark):
    df = spark.range(100).withColumn("constant", lit(0.1))
    assert df.agg(correlation("id", "constant")).first()[0] is None


def test_metrics_match_spark_ml(spark):
    df = frame(
        spark, [(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "close double, prediction double"
    )
    metrics = regression_metrics(df).first()
    assert tuple(metrics) == pytest.approx((3, (4 / 3) ** 0.5, 2 / 3, -1))
    for name in ("rmse", "mae", "r2"):
        evaluator = RegressionEvaluator(labelCol="close", metricName=name)
        assert metrics[name] == pytest.approx(evaluator.evaluate(df))


def test_r2_is_null_for_a_constant_close(spark):
    rows = [(0.1, i / 7) for i in range(30)]
    df = frame(spark, rows, "close double, prediction double")
    assert regression_metrics(df).first().r2 is None
