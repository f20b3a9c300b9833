"""Training sets built from the same DataFrame share one cache entry."""

from placecast.models.training import training_set


def test_cache_is_retained_until_last_training_set_exits(spark):
    df = spark.range(100).selectExpr("id % 7 AS x", "id AS y")
    with training_set(df, ["x"], "y") as outer:
        with training_set(df, ["x"], "y") as inner:
            assert inner.vectors.sameSemantics(outer.vectors)
        assert outer.vectors.storageLevel.useMemory
    assert not outer.vectors.storageLevel.useMemory
