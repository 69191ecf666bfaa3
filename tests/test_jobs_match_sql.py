"""Compare each job that has an equivalent SQL query against that query's result."""

import importlib
import importlib.util
import inspect
import uuid
from collections import defaultdict

import pytest

from demandgrid.plans.catalog import JOBS
from tests.support import (
    assert_same_rows,
    get_data_dir,
    open_database,
    get_physical_plan,
    run_cases_concurrently,
    get_selected_cases,
)

# Jobs that join against a table whose size grows with the input data.
LOOKUP_JOBS = (
    "ingest_scoring_csv",
    "demand_box_stats",
    "hotspot_zones",
    "unseen_cells_nearest",
    "out_of_fold_encoding",
    "feature_matrix",
    "baseline_metrics",
    "demand_history_features",
)


def _load_sql_statements() -> dict[str, str]:
    statements = {}
    for name, job in JOBS.items():
        module_name = f"{job.__module__}_sql"
        if importlib.util.find_spec(module_name):
            statements[name] = getattr(
                importlib.import_module(module_name), name.upper(), None
            )
    return {name: statement for name, statement in statements.items() if statement}


SQL_STATEMENTS = _load_sql_statements()


@pytest.fixture(scope="module")
def check(spark):
    """Yield a function that asserts a job's result matches its reference SQL.

    The function returns the physical plans of every DataFrame the job writes,
    checkpoints or returns.
    """
    dataframe_cls = type(spark.range(0))
    plans = defaultdict(list)

    def with_plan_capture(action):
        def wrapper(df, *args):
            plans[spark.sparkContext.getLocalProperty("case")].append(
                get_physical_plan(df)
            )
            return action(df, *args)

        return wrapper

    def run(name, data_dir):
        case_id = uuid.uuid4().hex
        spark.sparkContext.setLocalProperty("case", case_id)
        result = JOBS[name](spark, data_dir)
        assert_same_rows(
            result, open_database(data_dir).sql(SQL_STATEMENTS[name]).to_arrow_table()
        )
        assert (
            plans[case_id]
            or "output_dir" not in inspect.signature(JOBS[name]).parameters
        )
        return "".join([*plans[case_id], get_physical_plan(result)])

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls,
            "write",
            property(with_plan_capture(dataframe_cls.write.fget)),
        )
        patch.setattr(
            dataframe_cls, "checkpoint", with_plan_capture(dataframe_cls.checkpoint)
        )
        yield run


@pytest.fixture(scope="module")
def comparisons(request, check, awkward_folder, empty_folder):
    data_dirs = dict(
        generated=get_data_dir("sf0.001"), awkward=awkward_folder, empty=empty_folder
    )
    cases = get_selected_cases(request, test_job, "name", "tables")
    return run_cases_concurrently(
        lambda name, tables: check(name, data_dirs[tables]), cases
    )


@pytest.mark.parametrize("tables", ["generated", "awkward", "empty"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job(comparisons, name, tables):
    plan = comparisons[name, tables].result()
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in plan


@pytest.mark.parametrize("name", LOOKUP_JOBS)
def test_large_table_joins_do_not_force_broadcast(
    check, awkward_folder, without_broadcasts, name
):
    assert "BroadcastHashJoin" not in check(name, awkward_folder)
