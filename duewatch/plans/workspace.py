"""A cached master table and model for ad hoc queries on a directory of raw tables."""

import threading

from pyspark.sql import DataFrame, SparkSession

from duewatch.models.bundle import Bundle, load_bundle
from duewatch.plans.master import StoredMaster, build_master, read_master
from duewatch.plans.training import BUNDLE, train_model
from duewatch.sources.schemas import EXPORTS
from duewatch.sources.scratch import get_run_folder
from duewatch.sources.tables import Tables
from duewatch.sources.versions import VersionedFolder

_training_lock = threading.RLock()


class Workspace:
    """A scratch directory that holds the master table and model for the lifetime of the application.

    The first query that needs a model trains one, and later queries load it, so their results are
    consistent. If any raw file changes, a new workspace is used.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.tables = Tables(spark, data_dir)
        self.folder = (
            f"{get_run_folder(spark)}/workspace-{self.tables.fingerprint(*EXPORTS)}"
        )
        self.bundle_dir = f"{self.folder}/{BUNDLE}"

    @classmethod
    def trained(cls, spark: SparkSession, data_dir: str) -> "Workspace":
        """Return the workspace for ``data_dir``, training a model first if it has none."""
        workspace = cls(spark, data_dir)
        with _training_lock:
            if not VersionedFolder(spark, workspace.bundle_dir).current():
                workspace.train()
        return workspace

    def train(self) -> DataFrame:
        """Train the candidate models from scratch and return their comparison."""
        with _training_lock:
            if not StoredMaster(self.spark, self.folder).exists():
                build_master(self.spark, self.tables.folder, self.folder)
            return train_model(self.spark, self.folder, self.folder)

    def bundle(self) -> Bundle:
        return load_bundle(self.spark, self.bundle_dir)

    def scored_test_orders(self) -> DataFrame:
        """Return the held-out orders with their labels and the stored model's predicted probabilities."""
        return self.bundle().score_held_out(read_master(self.spark, self.folder))
