"""Fixtures for the training-data operators."""

import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def executed_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame checkpointed during the test."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def record_plan_and_checkpoint(df, eager=True):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df, eager)

    monkeypatch.setattr(df_class, "checkpoint", record_plan_and_checkpoint)
    return plans
