"""Tests for the rounding, formatting, date, relational and running aggregate helpers."""

from __future__ import annotations

import random
from collections import Counter
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from itertools import accumulate

import pytest
from pyspark.sql.functions import asc, col, lit, spark_partition_id, when

from lanewise.functions import dates, formatting, rounding
from lanewise.functions.literals import create_small_df
from lanewise.functions.relational import (
    find_skewed_keys,
    filter_by_keys,
    build_key_filter,
    latest_per_key,
    lookup,
    salted_join,
)
from lanewise.operators.running import with_running_min, with_running_sum
from tests.comparing import rows
from tests.marketplaces import parse_timestamp, day
from tests.sessions import settings


@pytest.mark.parametrize("places", [0, 1, 4])
@pytest.mark.parametrize("mode", [ROUND_HALF_UP, ROUND_HALF_EVEN])
def test_decimal_ratio_matches_python_decimal_rounding(spark, places, mode):
    pairs = [
        (numerator, denominator)
        for numerator in range(-60, 61)
        for denominator in (-800, -4, 2, 3, 20, 800)
    ]
    pairs.append((2**62 + 1, 2**61))
    quotient = rounding.decimal_ratio(
        "top", "bottom", places, half_even=mode == ROUND_HALF_EVEN
    )
    result_df = create_small_df(spark, pairs, "top long, bottom long").withColumn(
        "quotient", quotient
    )
    for numerator, denominator, actual in rows(result_df):
        assert actual == (Decimal(numerator) / denominator).quantize(
            Decimal(1).scaleb(-places), mode
        )


def test_zero_denominator_returns_null_or_zero(spark):
    quotients = [
        rounding.ratio(1, 0, 2),
        rounding.share(1, 0),
        rounding.share_or_zero(1, 0),
    ]
    assert rows(spark.range(1).select(*quotients)) == [(None, None, 0.0)]


def test_formats_numbers_for_display(spark):
    cases = {
        "3.40 E9": formatting.format_billions(3_395_000_000),
        "0.00 E9": formatting.format_billions(-1),
        "-1234.57 E9": formatting.format_billions(-1_234_565_000_000),
        "₹1,234.50 Cr": formatting.format_crore(12_345_050_000),
        "1,234,567": formatting.format_count(lit(1_234_567)),
        "7.0%": formatting.format_percent(7, 100),
        "58%": formatting.format_percent(23, 40, places=0),
        "12%": formatting.format_percent(1, 8, places=0),
        "0.0%": formatting.format_percent(0, 0),
    }
    assert rows(spark.range(1).select(*cases.values())) == [tuple(cases)]


def test_dates_ignore_daylight_saving(spark):
    dst_gap_df = create_small_df(
        spark, [(parse_timestamp("2023-03-12 02:30:00"),)], "t timestamp_ntz"
    )
    result_df = dst_gap_df.select(
        dates.month_label("t"),
        dates.week_start("t"),
        dates.add_days("t", 90),
        dates.seconds_between(
            dates.midnight(day("2023-03-12")), dates.add_days("t", 1)
        ),
    )
    assert rows(result_df) == [
        (
            "2023-03-01",
            day("2023-03-06"),
            parse_timestamp("2023-06-10 02:30:00"),
            95_400.0,
        )
    ]


def test_lookup_matches_int_and_long_keys_but_not_nulls(spark):
    fact_df = create_small_df(spark, [(1,), (1,), (2,), (None,)], "id int")
    lookup_df = create_small_df(
        spark, [(1, "a"), (2**40, "b"), (None, "c")], "id long, name string"
    )
    assert rows(lookup(fact_df, lookup_df, "id")) == [(1, "a"), (1, "a")]
    assert rows(filter_by_keys(lookup_df, fact_df, "id")) == [(1, "a")]


def test_salted_join_distributes_skewed_key_and_preserves_matches(spark):
    fact_rows = [(0 if n % 10 else n, n) for n in range(20_000)]
    fact_df = create_small_df(spark, fact_rows, "id int, member int")
    lanes_df = create_small_df(
        spark, [(0, "a"), (0, "b"), (10, "c"), (-1, "d")], "id int, lane string"
    )
    skewed_keys = find_skewed_keys(fact_df, "id", "member")
    shuffle_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_join_settings):
        joined_df = salted_join(fact_df, lanes_df, "id", "member", skewed_keys)
        actual = rows(joined_df.withColumn("task", spark_partition_id()))
    assert sorted(row[:3] for row in actual) == sorted(
        rows(fact_df.join(lanes_df, "id"))
    )
    assert max(Counter(row[3] for row in actual).values()) < len(actual) / 3


@pytest.mark.parametrize(
    ("limit", "exact", "kept"),
    [(3, False, [2, 5]), (2, True, [2, 5]), (2, False, [2, 3, 4, 5])],
)
def test_key_filter_broadcasts_only_within_limit(
    spark, monkeypatch, limit, exact, kept
):
    monkeypatch.setattr("lanewise.functions.relational.MAX_BROADCAST_KEYS", limit)
    key_filter = build_key_filter(
        create_small_df(spark, [(2,), (5,), (5,)], "id long"), "id", exact
    )
    assert sorted(row[0] for row in rows(key_filter(spark.range(10)))) == kept


def test_latest_per_key_preserves_nulls_in_latest_row(spark):
    versions = [(1, "old", 1), (1, None, 2), (1, None, 2), (2, "only", None)]
    df = create_small_df(spark, versions, "id int, text string, version int")
    latest_df = latest_per_key(df, ["id"], ["version"])
    assert sorted(rows(latest_df)) == [(1, None, 2), (2, "only", None)]


def test_running_aggregates_accumulate_across_range_partitions(spark):
    values = [random.Random(seed).randrange(-50, 50) for seed in range(500)]
    df = create_small_df(spark, enumerate(values), "place int, value int")
    sparse_col = when(col("place").isin(130, 400), -col("place"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sum_df = with_running_sum(df, [asc("place")], total=col("value"))
        min_df = with_running_min(df, [asc("place")], least=sparse_col)
    assert [row[-1] for row in sorted(rows(sum_df))] == list(accumulate(values))
    assert [row[-1] for row in sorted(rows(min_df))] == [None] * 130 + [-130] * 270 + [
        -400
    ] * 100
