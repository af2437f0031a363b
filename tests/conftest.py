"""Fixtures shared by all tests."""

import pytest
from pyspark.sql import SparkSession

from duewatch.models import classifiers
from duewatch.plans.workspace import Workspace
from duewatch.session import settings
from tests.awkward import generate_edge_case_tables
from tests.support import CLUSTER_LIKE_SETTINGS, sample_data_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST. Results must not depend on the session time zone."""
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )


@pytest.fixture
def like_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a sample of about 4,800 orders, enough for the models to learn a signal."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def workspace(spark, sample_dir):
    """Provide the sample's persisted master table and a model trained once with production settings."""
    return Workspace.trained(spark, sample_dir)


@pytest.fixture
def few_trees(monkeypatch):
    """Shrink the tree ensembles for tests that cover the training workflow rather than model quality."""
    for model_name, param_name in (
        (classifiers.RANDOM_FOREST, "numTrees"),
        (classifiers.GRADIENT_BOOSTING, "maxIter"),
    ):
        monkeypatch.setitem(classifiers.CANDIDATES[model_name].settings, param_name, 3)
