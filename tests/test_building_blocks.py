from collections import Counter
from itertools import accumulate
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from emberkit.functions.arrays import hash_longs
from emberkit.functions.numbers import long_hash, to_star_rating
from emberkit.functions.text import WHITE_SPACE, strip, tokens, words
from emberkit.functions.times import floor_seconds, from_epoch_seconds
from emberkit.operators.ordering import (
    with_row_number,
    with_running_totals,
    top_k_per_group,
)
from emberkit.operators.skew import lookup_join, split_by_group_size
from emberkit.operators.tiles import map_tiles
from emberkit.runtime import (
    MAX_TASK_ROWS_SETTING,
    MaterializedTable,
    new_shared_path,
    create_local_df,
)
from emberkit.sources.outputs import Output
from tests.support import assert_same_rows, group_by_key

# Key "hot" holds two thirds of the rows.
SKEWED_ROWS = [
    (Random(i).choice(["hot", "hot", f"k{i % 7}"]), 3 * i) for i in range(600)
]


@pytest.fixture
def skewed(spark):
    return create_local_df(
        spark, Random(0).sample(SKEWED_ROWS, len(SKEWED_ROWS)), "key string, x bigint"
    )


def test_row_numbers_and_running_totals_continue_across_partitions(
    skewed, many_partitions
):
    numbered_df = with_row_number(skewed, ["x"], "n", ["key"], start=1, size="size")
    actual = group_by_key(
        sorted(with_running_totals(numbered_df, ["x"], ["key"], total="x").collect())
    )
    for key, values in group_by_key(SKEWED_ROWS).items():
        totals = enumerate(zip(values, accumulate(values)), 1)
        assert actual[key] == [(x, n, len(values), total) for n, (x, total) in totals]


def test_top_k_per_group_applies_partial_limit_before_shuffle(skewed, capsys):
    top_k_per_group(skewed, ["key"], ["x"], 3).explain()
    plan = capsys.readouterr().out
    assert plan.index("Exchange") < plan.index("row_number(), 3, Partial")


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_salted_lookup_matches_plain_join_and_distributes_hot_key(
    spark, skewed, settings, how
):
    df = skewed.union(create_local_df(spark, [(None, 1)], "key string, x bigint"))
    lookup_df = create_local_df(
        spark, [("hot", 1), ("k1", 2), ("unused", 3)], "key string, y int"
    )
    expected = df.join(lookup_df, "key", how).collect()
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.enabled", False)
    settings(MAX_TASK_ROWS_SETTING, 10)
    actual = (
        lookup_join(df, lookup_df, "key", how)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_same_rows([row[:-1] for row in actual], expected)
    assert max(Counter(row.task for row in actual).values()) < 200


def test_split_by_group_size(skewed):
    small_df, large_df = split_by_group_size(skewed, ["key"], 100)
    assert {row.key for row in large_df.collect()} == {"hot"}
    assert small_df.count() + large_df.count() == len(SKEWED_ROWS)
    assert split_by_group_size(skewed, ["key"], 600)[1] is None


def test_tiles_have_bounded_size_and_cover_each_pair_once(skewed, limit_tasks):
    def get_shape(left, right):
        return {"height": [len(left)], "width": [len(right)]}

    limit_tasks(50)
    tiles_df = map_tiles(
        skewed,
        skewed,
        get_shape,
        "height int, width int",
        ids=("x", "x"),
        side=999,
        by=["key"],
    )
    actual = group_by_key(tiles_df.collect())
    assert max(max(shape) for shape in actual["hot"]) < 80
    pair_counts = {
        key: sum(height * width for height, width in shapes)
        for key, shapes in actual.items()
    }
    assert pair_counts == {
        key: len(values) ** 2 for key, values in group_by_key(SKEWED_ROWS).items()
    }


def test_materialized_tables_are_written_to_shared_directory(spark, skewed):
    table = MaterializedTable(skewed, top=F.max("x"))
    assert (table.rows, table.metrics["top"]) == (600, 1797)
    file = Path(table.frame.inputFiles()[0].removeprefix("file:"))
    assert (
        file.parent.parent
        == Path(new_shared_path(spark, "any").removeprefix("file:")).parent
    )
    table.discard()
    assert not file.parent.exists() and file.parent.parent.exists()


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_shared_path(SimpleNamespace(sparkContext=context, conf={}), "table")


def test_outputs_are_never_overwritten(spark, skewed, tmp_path):
    Output(spark, tmp_path).table("rows", skewed)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        Output(spark, tmp_path).table("rows", skewed)


def test_tokenizing_and_stripping_handle_whitespace_consistently(spark):
    df = create_local_df(
        spark, [(f"{c}ÀB🙂{c}{c}🙂x{c}",) for c in WHITE_SPACE], "text string"
    )
    for word_list, token_list, stripped in df.select(
        words("text"), tokens("text"), strip("text")
    ).collect():
        assert (word_list, token_list, len(stripped)) == (["ÀB🙂", "🙂x"], ["àb🙂"], 7)


def test_star_ratings_round_half_up_and_clamp_to_range(spark):
    expected = {-3.0: 1, 0.5: 1, 1.5: 2, 2.49: 2, 2.5: 3, 4.5: 5, 1e300: 5}
    ratings_df = create_local_df(
        spark, [(rating,) for rating in expected], "rating double"
    )
    assert (
        dict(ratings_df.select("rating", to_star_rating("rating")).collect())
        == expected
    )


def test_floor_seconds_aligns_pre_epoch_timestamps(spark):
    timestamp_df = spark.sql("SELECT TIMESTAMP_NTZ '1969-12-31 23:59:49.999999' AS t")
    (start,) = timestamp_df.select(from_epoch_seconds(floor_seconds("t", 10))).first()
    assert start.isoformat() == "1969-12-31T23:59:40"


def test_hash_longs_matches_spark_column_hash(spark):
    numbers = [0, 1, -1, 2**63 - 1, -(2**63), 123_456_789]
    df = create_local_df(spark, [(number,) for number in numbers], "n bigint")
    hashes = dict(df.select("n", long_hash(7, "n")).collect())
    assert hashes == dict(zip(numbers, hash_longs(7, numbers)))
