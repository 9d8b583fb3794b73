"""Session set-up and lineage cuts.

``build_session`` gives the settings the jobs are tuned for; callers on a
cluster normally pass their own session instead. ``checkpoint`` cuts a plan's
lineage by writing it to the checkpoint folder the cluster names in
``spark.checkpoint.dir``; that folder must be on shared storage so a lost
executor's work can be read back by another. ``ship_package`` makes this package
importable in the Python workers of a job.
"""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
#: Whether Spark removes the shuffle files of a query as soon as it ends.
CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folder of the packed package by application; Spark serves the file from there until the process ends.
_shipped: dict[str, tempfile.TemporaryDirectory] = {}


def build_session(master: str | None = None, app_name: str = "tessera", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution, skew-join splitting and UTC time.

    ``master`` is left to the launcher when None. ``shuffle_partitions`` is the
    initial shuffle width; adaptive execution coalesces small partitions and
    splits skewed ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def choose_checkpoint_dir(current: str | None, named: str | None, master: str) -> str | None:
    """Which checkpoint folder to use: ``None`` means keep the context's ``current`` one.

    A folder the context already has wins, then the one ``spark.checkpoint.dir``
    names. Only a local-mode session may get a fresh temporary folder; a
    cluster session without either is an error, since a machine-local folder
    would not survive the loss of that machine.
    """
    if current:
        return None
    if named:
        return named
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a shared folder before running this job")
    return tempfile.mkdtemp(prefix="tessera-checkpoints-")


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of this session, setting one only where none is named."""
    sc = spark.sparkContext
    named = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    chosen = choose_checkpoint_dir(sc.getCheckpointDir(), named, sc.master)
    if chosen is not None:
        sc.setCheckpointDir(chosen)
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Nothing reads the shuffle files behind it again, so Spark removes them at once. It would
    otherwise keep them until the driver's next garbage collection, which may be long after the job.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    before = spark.conf.get(CLEANUP_KEY, "false")
    spark.conf.set(CLEANUP_KEY, "true")
    try:
        return df.select("*").checkpoint(eager=True)  # a query takes the setting that holds when it is made
    finally:
        spark.conf.set(CLEANUP_KEY, before)


def ship_package(spark: SparkSession) -> None:
    """Send this package to the session's Python workers, once per application.

    Workers then run the library's Python functions from any working folder and
    on machines where it isn't installed.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    root = Path(__file__).parent
    folder = _shipped[sc.applicationId] = tempfile.TemporaryDirectory(prefix="tessera-package-")
    path = Path(folder.name, f"{root.name}.zip")
    with zipfile.ZipFile(path, "w") as z:
        for file in sorted(root.rglob("*.py")):
            z.write(file, file.relative_to(root.parent))
    sc.addPyFile(str(path))
