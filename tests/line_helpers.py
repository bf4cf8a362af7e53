"""Test tables, a DuckDB view of them, and row comparison."""

from __future__ import annotations

import glob
import os


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def duck(tables_dir: str):
    """A DuckDB connection with every table of ``tables_dir`` as a view."""
    import duckdb

    con = duckdb.connect()
    for f in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(f).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def as_multiset(rows) -> list[tuple]:
    def norm(v):
        if isinstance(v, (list, tuple)):
            return tuple(v)
        if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
            # numpy arrays become tuples; numpy scalars become Python scalars.
            v = v.tolist()
            return tuple(v) if isinstance(v, list) else v
        return v

    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def rows_made(df, node: str) -> int:
    """Most rows that one plan node whose name has ``node`` in it gave while ``df`` was collected."""
    most, todo = 0, [df._jdf.queryExecution().executedPlan()]
    while todo:
        plan = todo.pop()
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            todo.append(plan.executedPlan())
        elif kind.endswith("QueryStageExec"):
            todo.append(plan.plan())
        children = plan.children()
        todo += [children.apply(i) for i in range(children.size())]
        if node in kind and plan.metrics().contains("numOutputRows"):
            most = max(most, plan.metrics().apply("numOutputRows").value())
    return most
