"""Tests that the ranker jobs materialize one row per customer or result, never one per candidate."""

import pytest
from basketlens.recommenders import hybrid
from basketlens.sources import storage
from tests.builders import make_order_lines_df, make_clustered_order_lines, table
from tests.support import rows


@pytest.fixture(scope="module")
def lines(spark):
    return make_order_lines_df(spark, make_clustered_order_lines(1))


@pytest.fixture(scope="module")
def signals(lines):
    return hybrid.learn_signals(hybrid.split_holdout(lines)[0], [])


@pytest.fixture
def stored(lines, signals, monkeypatch):
    """Record the DataFrames that are checkpointed after the signals have been learned."""
    checkpointed_dfs, dataframe_cls = [], type(lines)
    monkeypatch.setattr(hybrid, "learn_signals", lambda *_, **__: signals)
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df, original_checkpoint=dataframe_cls.checkpoint: checkpointed_dfs.append(
            result := original_checkpoint(df)
        )
        or result,
    )
    return checkpointed_dfs


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(spark):
    original_setting = spark.conf.get(storage._SHUFFLE_CLEANUP_CONF)
    contexts = storage.releasing_shuffles(spark), storage.releasing_shuffles(spark)
    for context in contexts:
        context.__enter__()
    settings = [
        context.__exit__(None, None, None)
        or spark.conf.get(storage._SHUFFLE_CLEANUP_CONF)
        for context in contexts
    ]
    assert settings == ["true", original_setting]
