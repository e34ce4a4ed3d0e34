import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    desc,
    lit,
    nullif,
    spark_partition_id,
)

from tallyfit.operators.sampling import (
    ROW_KEY,
    assign_split,
    resample,
    sample,
    sample_by,
    split_train_test,
    with_row_keys,
)
from tests import brute_force
from tests.helpers import assert_same_rows

N_ROWS = 20_000


@pytest.fixture(scope="module")
def table(spark):
    return spark.range(N_ROWS).withColumn("stratum", nullif(col("id") % 4, lit(3)))


def ids(df):
    return set(df.toArrow()["id"].to_pylist())


def test_sample_depends_only_on_key_and_seed(table):
    sampled_ids = ids(sample(table, "id", 0.7))
    assert len(sampled_ids) == pytest.approx(0.7 * N_ROWS, rel=0.02)
    assert (
        ids(sample(table.repartition(7).sortWithinPartitions(desc("id")), "id", 0.7))
        == sampled_ids
    )
    assert ids(sample(table.filter("id < 500"), "id", 0.7)) == {
        key for key in sampled_ids if key < 500
    }
    assert len(ids(sample(table, "id", 0.7, seed=124)) & sampled_ids) == pytest.approx(
        0.49 * N_ROWS, rel=0.03
    )


def test_sample_is_independent_of_train_test_split(table):
    _, test_df = split_train_test(table, "id")
    assert sample(test_df, "id", 0.5).count() == pytest.approx(0.15 * N_ROWS, rel=0.06)


def test_sample_by_applies_per_stratum_fractions(table):
    counts = dict(
        sample_by(table, "id", "stratum", {0: 1, 1: 0.2, None: 0.6})
        .groupBy("stratum")
        .count()
        .collect()
    )
    assert counts.pop(0) == N_ROWS / 4
    assert counts == pytest.approx({1: 0.05 * N_ROWS, None: 0.15 * N_ROWS}, rel=0.1)


def test_train_test_split_matches_python_reference(table):
    train_df, test_df = split_train_test(table, "id")
    expected = {key for key in range(N_ROWS) if brute_force.ticket(key) < 0.7 * 2**32}
    assert (ids(train_df), ids(test_df)) == (expected, set(range(N_ROWS)) - expected)


@given(st.lists(st.integers(0, 9), min_size=1, max_size=4).filter(any))
def test_splits_cover_all_rows_in_proportion_to_weights(table, weights):
    split_weights = {f"part {index}": weight for index, weight in enumerate(weights)}
    sizes = dict(
        assign_split(table, "id", split_weights).groupBy("split_name").count().collect()
    )
    assert sum(sizes.values()) == N_ROWS
    expected_fractions = {
        name: weight / sum(weights) for name, weight in split_weights.items() if weight
    }
    assert {name: size / N_ROWS for name, size in sizes.items()} == pytest.approx(
        expected_fractions, abs=0.015
    )


def test_row_keys_are_unique_deterministic_and_spread_duplicates_across_partitions(
    spark,
):
    input_df = spark.range(60_004).selectExpr(
        "if(id < 2, NULL, 1) AS `a.a`", "if(id IN (2, 3), NULL, 1) AS b"
    )

    def summarize_partitions(df):
        grouped = with_row_keys(df, n_partitions=4).groupBy(
            "`a.a`", "b", spark_partition_id().alias("task")
        )
        return grouped.agg(count("*").alias("n_rows"), bit_xor(ROW_KEY))

    assert with_row_keys(input_df).select(ROW_KEY).distinct().count() == 60_004
    assert_same_rows(
        summarize_partitions(input_df.coalesce(1)),
        summarize_partitions(input_df.repartition(7)),
    )
    assert summarize_partitions(input_df).filter("n_rows > 40000").isEmpty()


def test_resample_ignores_partitioning_and_supports_zero_and_large_means(table):
    small_df = table.filter("id < 50")
    assert_same_rows(
        resample(small_df, "id", 2), resample(small_df.repartition(7), "id", 2)
    )
    assert resample(small_df, "id", 0).isEmpty()
    assert resample(small_df, "id", 1_000).count() == pytest.approx(50_000, rel=0.02)


def test_rejects_invalid_fractions_and_weights(table):
    with pytest.raises(ValueError, match="fraction"):
        sample(table, "id", 70)
    with pytest.raises(ValueError, match="weights"):
        assign_split(table, "id", {"a": 2, "b": -1})
