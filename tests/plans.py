"""Helpers for inspecting a job's physical plans and operator input row counts."""

from contextlib import contextmanager, redirect_stdout
from io import StringIO
from threading import Lock
from unittest.mock import patch


@contextmanager
def written_plans(spark):
    """Yield a list that captures the physical plan of every DataFrame written inside the context."""
    df_class = type(spark.range(0))
    plans = []
    stdout_lock = Lock()
    get_writer = df_class.write.fget

    def explain_and_write(df):
        with stdout_lock, redirect_stdout(StringIO()) as plan_buffer:
            df.explain()
        plans.append(plan_buffer.getvalue())
        return get_writer(df)

    with patch.object(df_class, "write", property(explain_and_write)):
        yield plans


def count_operator_input_rows(df, operator_name):
    """Execute ``df`` and return the input row count of the deepest ``operator_name`` node.

    Only the first child of each plan node is followed. Adaptive query execution must be disabled.
    """
    df.collect()
    path = [df._jdf.queryExecution().executedPlan()]
    while path[-1].children().nonEmpty():
        path.append(path[-1].children().head())
    descendants = path[
        max(
            depth for depth, node in enumerate(path) if node.nodeName() == operator_name
        )
        + 1 :
    ]
    metrics = next(
        node.metrics()
        for node in descendants
        if node.metrics().contains("numOutputRows")
    )
    return metrics.apply("numOutputRows").value()
