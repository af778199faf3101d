"""Tests for the CLI, Spark session configuration and cluster deployment requirements."""

from importlib import import_module
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from svframes import cli, workspace
from svframes.catalog import JOBS
from svframes.session import build_session


def test_user_config_overrides_session_defaults(spark, set_option):
    set_option("spark.sql.session.timeZone", "Asia/Kolkata")
    assert build_session().conf.get("spark.sql.session.timeZone") == "Asia/Kolkata"
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_all_jobs_are_documented_in_help_and_readme():
    help_text = cli.build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name for name in JOBS if name not in help_text or f"`{name}`" not in readme
    ] == []


def test_outputs_and_checkpoints_use_shared_folder(spark):
    shared_folder = spark.conf.get("spark.checkpoint.dir")
    workspace.materialize(spark.range(1))
    assert workspace.resolve_output_folder(spark, None, "job").startswith(
        f"{shared_folder}/job-"
    )
    assert shared_folder in spark.sparkContext.getCheckpointDir()


def test_executor_modules_are_pickled_by_value():
    root = Path(workspace.__file__).parents[1]
    executor_files = [
        path
        for path in root.glob("svframes/**/*.py")
        if "import pyarrow" in path.read_text()
    ]
    module_names = {
        ".".join(path.relative_to(root).with_suffix("").parts)
        for path in executor_files
    }
    modules = list(map(import_module, module_names))
    registered = cloudpickle.list_registry_pickle_by_value()
    assert modules and all(
        {module.__name__, module.__package__} & registered for module in modules
    )


def test_cluster_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
