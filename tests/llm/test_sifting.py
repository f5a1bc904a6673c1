"""Test that Bloom filter prefiltering loses no rows, even when the filter is saturated."""

import pytest
from pyspark.sql.functions import col

from orderlake.llm import sifting
from tests.support import get_executed_plan, values


def test_bloom_filter_identifies_most_unmatched_rows_without_shuffle(spark):
    candidates_df, unmatched_df = sifting.split_by_bloom_filter(
        spark.range(10_000), spark.range(0, 10_000, 10), "id"
    )
    assert set(range(0, 10_000, 10)) <= {row.id for row in candidates_df.collect()}
    assert (
        candidates_df.count() < 1010
        and candidates_df.count() + unmatched_df.count() == 10_000
    )
    assert "hashpartitioning" not in get_executed_plan(unmatched_df)


@pytest.mark.parametrize("words", [1, 16, sifting.FILTER_WORDS])
def test_drops_non_representatives_even_when_filter_is_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sifting, "FILTER_WORDS", words)
    df = spark.range(1000).union(spark.range(1000))
    membership_df = spark.range(500).withColumn("leads", col("id") < 3)
    retained_ids = [
        key
        for (key,) in values(
            sifting.keep_representatives(df, membership_df, "id"), "id"
        )
    ]
    assert retained_ids == [0, 1, 2, *sorted([*range(500, 1000)] * 2)]
