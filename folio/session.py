"""Session helpers: a configured SparkSession and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def get_session(
    master: str | None = None,
    app_name: str = "folio",
    shuffle_partitions: int | None = None,
    driver_memory: str | None = None,
) -> SparkSession:
    """Return a SparkSession with the settings the jobs assume.

    UTC session time zone (request logs are UTC), adaptive execution with skew
    handling, and Arrow for the few Python kernels.  On a cluster, pass no
    master and let spark-submit decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply session settings the jobs rely on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that holds checkpoints and work tables.

    A folder already given to ``setCheckpointDir`` wins, then the session's
    ``spark.checkpoint.dir``.  With neither, a local session gets a fresh
    temporary folder; a cluster has no folder that every executor sees, so
    there the missing setting is an error.
    """
    context = spark.sparkContext
    registered = context.getCheckpointDir()
    if registered:
        return registered
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="folio-checkpoints-")
    context.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def ship_code() -> None:
    """Serialise this package's functions and classes by value into Python tasks.

    Python kernels (the encoder, the blocked vector kernel, the rate-limit
    recurrence) then run on executors where the package is not installed.
    """
    import folio

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    try:
        cloudpickle.register_pickle_by_value(folio)
    except ValueError:
        pass


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return a scan of what was written.

    Like ``materialize`` it cuts the lineage and survives lost executors; the
    Parquet form is smaller and lets later reads take single columns.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The data goes to the shared ``spark.checkpoint.dir`` folder, so it
    survives the loss of any executor, and later plans that reuse it stay
    small.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
