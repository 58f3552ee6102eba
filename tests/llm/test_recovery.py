"""Test that jobs return the same result when tasks fail and are retried."""

import pytest
from pyspark import TaskContext

from lodgehouse.llm import queries
from tests.support import assert_same_table, data_folder


@pytest.mark.parametrize(
    "job",
    [queries.token_file_index, queries.toxicity_scores, queries.language_model_scores],
)
def test_result_is_unchanged_when_tasks_fail_after_emitting_output(
    spark, monkeypatch, tmp_path, job
):
    data_dir = data_folder("sf0.001")
    dataframe_cls = type(spark.range(0))
    expected = job(spark, data_dir).toArrow()
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_in_arrow_with_failure(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            task_context = TaskContext.get()
            if task_context.partitionId() == task_context.attemptNumber() == 0:
                (tmp_path / f"lost-{task_context.stageId()}").touch()
                # Simulate executor loss.
                raise OSError("executor lost")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_with_failure)
    assert_same_table(job(spark, data_dir), expected)
    assert list(tmp_path.glob("lost-*"))
