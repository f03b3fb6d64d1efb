"""Shared fixtures: the test Spark session, and settings that exercise large-data code paths on small inputs."""

from __future__ import annotations

import uuid

import pytest

from basketlens import limits
from basketlens.session import get_session
from basketlens.sources.storage import glob_paths

pytest.register_assert_rewrite("tests.support")

_TIGHT_LIMITS = {
    limits.HOT_KEY_ROWS: 10,
    limits.MAX_POSTING_LENGTH: 8,
    limits.MAX_VECTOR_LENGTH: 30,
    limits.TILE_PRODUCTS: 4000,
    limits.TILE_VECTORS: 32,
}


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # A time zone with DST exposes code that treats the shop's local timestamps as instants.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tight_limits(configure):
    """Lower the limits so a few dozen rows count as hot keys, frequent features, long vectors and oversized cells."""
    for limit, value in _TIGHT_LIMITS.items():
        configure(limit.key, value)


@pytest.fixture
def short_stretches(monkeypatch):
    """Reduce the blocks per task so each query is compared with its targets across multiple tasks."""
    monkeypatch.setattr("basketlens.similarity.blocks._BLOCKS_PER_TASK", 2)


@pytest.fixture
def no_broadcasts(configure):
    configure(limits.BROADCAST_BYTES.key, -1)


@pytest.fixture(params=["default limits", "tight limits"])
def any_limits(request):
    if request.param == "tight limits":
        request.getfixturevalue("tight_limits")


@pytest.fixture
def shuffled_bytes(spark):
    """Return a function that runs an action and reports its total shuffle write bytes."""
    sc = spark.sparkContext

    def measure_shuffle_bytes(action):
        sc.setLocalProperty("spark.jobGroup.id", job_group := uuid.uuid4().hex)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        status_store = sc._jsc.sc().statusStore()
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        return sum(
            status_store.lastStageAttempt(stage_id).shuffleWriteBytes()
            for stage_id in stage_ids
            if tracker.getStageInfo(stage_id)
        )

    return measure_shuffle_bytes


@pytest.fixture
def is_on_disk():
    """Return a function that checks whether a DataFrame's checkpoint files still exist."""

    def checkpoint_exists(df):
        checkpoint_dir = (
            df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        return bool(glob_paths(df.sparkSession, checkpoint_dir))

    return checkpoint_exists


@pytest.fixture
def checkpoints(spark, monkeypatch):
    """Record every DataFrame checkpointed during one test."""
    df_class = type(spark.range(1))
    checkpointed_dfs = []

    def record_checkpoint(df, original_checkpoint=df_class.checkpoint):
        checkpointed_dfs.append(result_df := original_checkpoint(df))
        return result_df

    monkeypatch.setattr(df_class, "checkpoint", record_checkpoint)
    return checkpointed_dfs
