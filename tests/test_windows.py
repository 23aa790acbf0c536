"""The operators for large groups match Spark's native window functions."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    lag,
    last,
    lead,
    lit,
    ntile,
    row_number,
    sequence,
    sort_array,
)

from tests.support import as_on_a_cluster, assert_same_rows, configured, collect_rows
from tillroll.operators import windows
from tillroll.operators.asof import asof_join
from tillroll.operators.distribution import cumulative_counts, quantile
from tillroll.operators.groups import (
    latest_per_key,
    upsert_rows,
    top_per_group,
    with_group_totals,
)
from tillroll.operators.series import fill_gaps


@pytest.fixture(autouse=True)
def sliced_finely(spark):
    with as_on_a_cluster(spark):
        yield


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed data where half the rows share a group key and half share a value; both may be null."""
    rng = Random(5)
    groups = ["hot"] * 12 + [None] * 3 + list("abcdefghi")
    values = [7] * 12 + [None, None, *range(-5, 5)]
    rows = [
        (key, rng.choice(groups), rng.choice(values), rng.choice([None] * 30 + [key]))
        for key in range(600)
    ]
    return spark.createDataFrame(rows, "id long, team string, value long, rare long")


@pytest.mark.parametrize(
    ("slices", "partition_by", "descending"),
    [(1, ["team"], False), (5, [], True), (23, ["team"], True), (23, [], False)],
)
def test_sliced_windows_match_native_windows(
    spark, skewed, slices, partition_by, descending
):
    with configured(spark, {"spark.sql.shuffle.partitions": str(slices)}):
        actual_df = windows.sliced_window(
            skewed,
            partition_by=partition_by,
            order_by=["value"],
            descending=descending,
            tie_break=["id"],
            position=windows.RowNumber(),
            rank=windows.Rank(),
            dense_rank=windows.DenseRank(),
            running=windows.RunningSum("id"),
            total=windows.GroupSum("rare"),
            size=windows.GroupSize(),
            before=windows.Lag("value"),
            after=windows.Lead("value"),
            known=windows.LastKnown("rare"),
        )
    group_window = Window.partitionBy(*partition_by)
    sort_order = desc("value") if descending else asc("value")
    ordered_window = group_window.orderBy(sort_order, "id")
    expected_df = skewed.select(
        "*",
        row_number().over(ordered_window),
        F.rank().over(group_window.orderBy(sort_order)),
        dense_rank().over(group_window.orderBy(sort_order)),
        F.sum("id").over(ordered_window),
        F.sum("rare").over(group_window),
        count("*").over(group_window),
        lag("value").over(ordered_window),
        lead("value").over(ordered_window),
        last("rare", ignorenulls=True).over(ordered_window),
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_ntile_matches_native_ntile_for_every_group_size(spark):
    df = spark.range(1, 120).select(
        col("id").alias("size"), explode(sequence(lit(1), "id")).alias("at")
    )
    ordered_window = Window.partitionBy("size").orderBy("at")
    comparison_df = df.select(
        *(
            windows.ntile("at", "size", n) == ntile(n).over(ordered_window)
            for n in (1, 4, 7, 100)
        )
    )
    assert set(collect_rows(comparison_df)) == {(True, True, True, True)}


def test_group_totals_are_correct_for_hot_and_regular_keys(skewed):
    actual_df = with_group_totals(
        skewed, ["team"], total=F.sum("value"), least=F.min("rare")
    )
    team_window = Window.partitionBy("team")
    assert_same_rows(
        collect_rows(actual_df),
        collect_rows(
            skewed.select(
                "*", F.sum("value").over(team_window), F.min("rare").over(team_window)
            )
        ),
    )


def test_quantile_uses_nearest_rank(skewed):
    non_null_df = skewed.dropna(subset=["value"])
    actual_df = (
        cumulative_counts(non_null_df, ["team"], "value")
        .groupBy("team")
        .agg(quantile("value", 1, 4))
    )
    team_values = collect_rows(
        non_null_df.groupBy("team").agg(sort_array(collect_list("value")))
    )
    assert dict(collect_rows(actual_df)) == {
        team: sorted_values[(len(sorted_values) + 3) // 4 - 1]
        for team, sorted_values in team_values
    }


def test_asof_join_matches_latest_state_at_or_before_each_event(spark):
    rng = Random(6)
    keys = [1] * 6 + [2, 3, 4, None]
    events = [
        (event_id, rng.choice(keys), rng.choice([None, *range(60)]))
        for event_id in range(300)
    ]
    states = {
        (rng.choice(keys), rng.randrange(5, 60)): rng.choice([None, value])
        for value in range(25)
    }

    def get_state_as_of(key, event_time):
        if key is None or event_time is None:
            return None, None
        candidates = [
            (valid_from, state)
            for (state_key, valid_from), state in states.items()
            if state_key == key and valid_from <= event_time
        ]
        return max(candidates, default=(None, None))

    actual_df = asof_join(
        spark.createDataFrame(events, "id long, key long, time long"),
        spark.createDataFrame(
            [(*key, state) for key, state in states.items()],
            "key long, since long, state long",
        ),
        "key",
        "time",
        "since",
    )
    assert_same_rows(
        collect_rows(actual_df),
        [
            (event_id, key, event_time, *get_state_as_of(key, event_time))
            for event_id, key, event_time in events
        ],
    )


def test_fill_gaps_zero_fills_to_bounds(spark):
    series_df = spark.createDataFrame(
        [("a", 2, 5), ("a", 4, 6), ("b", 3, 7)], "name string, step int, value long"
    )
    assert sorted(collect_rows(fill_gaps(series_df, "step", ["name"]))) == [
        ("a", 2, 5),
        ("a", 3, 0),
        ("a", 4, 6),
        ("b", 3, 7),
    ]
    padded_df = fill_gaps(series_df, "step", ["name"], first=lit(1), last=lit(4))
    assert [value for _, _, value in sorted(collect_rows(padded_df))] == [
        0,
        5,
        0,
        6,
        0,
        0,
        7,
        0,
    ]


def test_upsert_overwrites_with_latest_row_including_nulls(spark):
    target_df = spark.createDataFrame(
        [(1, "old"), (2, "kept")], "key long, text string"
    )
    updates_df = spark.createDataFrame(
        [(1, "newer", 5), (1, None, 6), (3, "added", 1)],
        "key long, text string, at long",
    )
    merged_df = upsert_rows(
        target_df, latest_per_key(updates_df, ["key"], ["at"]), ["key"]
    )
    assert sorted(collect_rows(merged_df)) == [
        (1, None, 6),
        (2, "kept", None),
        (3, "added", 1),
    ]


def test_top_per_group_keeps_all_ties(spark):
    df = spark.createDataFrame(
        [("a", value) for value in (9, 9, 8, 8, 8, 7)], "team string, value long"
    )
    assert sorted(
        rank
        for *_, rank in collect_rows(top_per_group(df, ["team"], "value", 2, "place"))
    ) == [1, 1, 2, 2, 2]
