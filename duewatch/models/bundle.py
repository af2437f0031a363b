"""Model bundle: the trained model and all scoring artifacts, published and loaded as one unit."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from duewatch.columns import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from duewatch.errors import InputError
from duewatch.features.baselines import build_feature_table
from duewatch.features.encoding import Encoder
from duewatch.features.lookups import Lookups
from duewatch.features.splits import TEST_ROWS, with_split
from duewatch.models.calibration import Calibration
from duewatch.models.classifiers import CANDIDATES, DelayModel
from duewatch.operators.sampling import StratifiedSplit
from duewatch.session import run_concurrently
from duewatch.sources.files import StoredPath
from duewatch.sources.versions import Version, VersionedFolder

_MANIFEST = "manifest.json"
_CLASSIFIER = "classifier"
_ROUTES = "route_distances"
_CALIBRATION = "calibration"
_SERVING_POINTER = "serve"
_ROUTE_SCHEMA = "seller_state string, customer_state string, distancia_aprox double"


@dataclass(frozen=True)
class Bundle:
    """A stored model version. Of its ``source_rows`` input rows, the ``held_out`` split was excluded from training."""

    location: str
    model: DelayModel
    lookups: Lookups
    held_out: StratifiedSplit
    source_rows: int | None
    calibration: Calibration | None

    @classmethod
    def load(cls, spark: SparkSession, version_dir: str) -> "Bundle":
        manifest = _read_manifest(spark, version_dir)
        if tuple(manifest["features"]) != FEATURES:
            raise InputError(
                f"The bundle at {version_dir} was trained on other features; train the model again."
            )
        classifier = (
            CANDIDATES[manifest["model"]]
            .fitted.read()
            .session(spark)
            .load(f"{version_dir}/{_CLASSIFIER}")
        )
        return cls(
            version_dir,
            DelayModel(manifest["model"], Encoder(manifest["indicators"]), classifier),
            Lookups(manifest["feature_baselines"], _read_routes(spark, version_dir)),
            StratifiedSplit(**manifest["held_out"]),
            manifest.get("source_rows"),
            _read_calibration(spark, version_dir),
        )

    def score_history(self, master_df: DataFrame) -> DataFrame:
        """Return historical orders with their features, label, ``split`` and predicted probability."""
        return self.model.score(self._history(master_df))

    def score_held_out(self, master_df: DataFrame) -> DataFrame:
        """Like ``score_history``, for the test split only. Filters first, or Spark would encode every order."""
        return self.model.score(self._history(master_df).where(TEST_ROWS))

    def _history(self, master_df: DataFrame) -> DataFrame:
        return with_split(
            build_feature_table(master_df, self.lookups.baselines), self.held_out
        )


class ModelStore(VersionedFolder):
    """Versioned bundle store. The latest version is active unless its serving pointer names an earlier one."""

    def active(self) -> Version:
        latest_version = self.latest()
        pointers = VersionedFolder(
            self.spark, f"{latest_version.location}/{_SERVING_POINTER}"
        ).current()
        if not pointers:
            return latest_version
        return self._numbered(
            StoredPath(self.spark, f"{pointers[-1].location}/version.json").read_json()
        )

    def activate(self, version_number: int) -> None:
        self.record_choice(
            self.latest().location, self._numbered(version_number).number
        )

    def record_choice(self, latest_dir: str, version_number: int) -> None:
        """Write the serving pointer. If ``latest_dir`` is still being published, both become visible together."""
        with VersionedFolder(
            self.spark, f"{latest_dir}/{_SERVING_POINTER}"
        ).publishing() as pointer_dir:
            StoredPath(self.spark, f"{pointer_dir}/version.json").write_json(
                version_number
            )

    def _numbered(self, version_number: int) -> Version:
        versions = {version.number: version for version in self.history()}
        if version_number not in versions:
            raise InputError(
                f"{self.location} has no version {version_number}; it holds {sorted(versions)}."
            )
        return versions[version_number]


def write_bundle(
    spark: SparkSession,
    version_dir: str,
    model: DelayModel,
    lookups: Lookups,
    held_out: StratifiedSplit,
    source_rows: int | None,
) -> None:
    run_concurrently(
        spark,
        lambda: model.classifier.write()
        .session(spark)
        .save(f"{version_dir}/{_CLASSIFIER}"),
        lambda: lookups.routes.write.parquet(f"{version_dir}/{_ROUTES}"),
    )
    manifest = {
        "model": model.name,
        "features": FEATURES,
        "categorical_features": CATEGORICAL_FEATURES,
        "numeric_features": NUMERIC_FEATURES,
        "feature_baselines": lookups.baselines,
        "source_rows": source_rows,
        "held_out": asdict(held_out),
        "indicators": model.encoder.indicators,
    }
    StoredPath(spark, f"{version_dir}/{_MANIFEST}").write_json(manifest)


def save_bundle(
    spark: SparkSession,
    bundle_dir: str,
    model: DelayModel,
    lookups: Lookups,
    held_out: StratifiedSplit,
    source_rows: int | None = None,
) -> None:
    """Publish and activate a new bundle. ``load_bundle`` returns the previous one until the write completes."""
    with ModelStore(spark, bundle_dir).publishing() as version_dir:
        write_bundle(spark, version_dir, model, lookups, held_out, source_rows)


def save_calibration(
    spark: SparkSession, bundle: Bundle, calibration: Calibration
) -> None:
    """Save a calibration under the model version it was fitted for. A newly trained model has none."""
    with VersionedFolder(
        spark, f"{bundle.location}/{_CALIBRATION}"
    ).publishing() as calibration_dir:
        StoredPath(spark, f"{calibration_dir}/mapping.json").write_json(
            asdict(calibration)
        )


def _read_calibration(spark: SparkSession, version_dir: str) -> Calibration | None:
    versions = VersionedFolder(spark, f"{version_dir}/{_CALIBRATION}").current()
    return (
        Calibration(
            **StoredPath(spark, f"{versions[-1].location}/mapping.json").read_json()
        )
        if versions
        else None
    )


def _read_manifest(spark: SparkSession, version_dir: str) -> dict:
    return StoredPath(spark, f"{version_dir}/{_MANIFEST}").read_json()


def _read_routes(spark: SparkSession, version_dir: str) -> DataFrame:
    return spark.read.schema(_ROUTE_SCHEMA).parquet(f"{version_dir}/{_ROUTES}")


def read_model_name(spark: SparkSession, bundle_dir: str) -> str:
    """Read the active bundle's model name without loading the classifier."""
    return _read_manifest(spark, ModelStore(spark, bundle_dir).active().location)[
        "model"
    ]


def read_serving_routes(spark: SparkSession, bundle_dir: str) -> DataFrame:
    """Read the active bundle's route distances without loading the classifier."""
    return _read_routes(spark, ModelStore(spark, bundle_dir).active().location)


def load_bundle(spark: SparkSession, bundle_dir: str) -> Bundle:
    """Load the active bundle."""
    return Bundle.load(spark, ModelStore(spark, bundle_dir).active().location)
