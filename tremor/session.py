"""Session settings and the shared folder used for lineage cuts and job outputs."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

#: Settings the jobs are planned for: adaptive execution with skew-join splitting and
#: partition coalescing, Arrow for the few pandas-backed steps, and RocksDB for streaming
#: state, which grows with the number of events for the cross-snapshot jobs.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(app_name: str = "tremor", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints, as named by ``spark.checkpoint.dir``.

    The setting is read from the session. Only a local session without it gets a
    fresh folder of its own; on a cluster a missing setting is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster; "
                "iterative jobs cut their lineage there")
        configured = tempfile.mkdtemp(prefix="tremor-shared-")
        log.warning("spark.checkpoint.dir unset in local mode; using %s", configured)
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Jobs with Python steps on executors (stateful streaming functions, the URL
    data source) need the package there. When it is not installed in the
    executors' environment but imported from a source tree, it is zipped once
    per SparkContext and added with ``addPyFile``.
    """
    import os
    import zipfile
    from pathlib import Path

    import tremor

    sc = spark.sparkContext
    if getattr(sc, "_tremor_shipped", False):
        return
    pkg_dir = Path(tremor.__file__).resolve().parent
    if "site-packages" in pkg_dir.parts or "dist-packages" in pkg_dir.parts:
        sc._tremor_shipped = True
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="tremor-pkg-"), "tremor.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(pkg_dir.rglob("*")):
            if path.is_file() and path.suffix in (".py", ".sql"):
                zf.write(path, path.relative_to(pkg_dir.parent).as_posix())
    sc.addPyFile(archive)
    sc._tremor_shipped = True
