"""Spark session helpers: shared scratch storage, materialization and task sizing."""

import math
import tempfile
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

# Expensive stages get at least one task per BYTES_PER_TASK of input files. Past MAX_DERIVED_TASKS, tasks get
# larger instead, because several operators collect or broadcast a few values per task.
BYTES_PER_TASK = 32 << 20
MAX_DERIVED_TASKS = 100_000
_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def build_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for the jobs. ``master`` defaults to the spark-submit setting."""
    builder = SparkSession.builder.appName("argumark").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # Capturing the call site of every column expression doubles plan construction time.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(extra_conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="argumark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory to avoid recomputation on reuse or executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_parquet(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as Parquet, so that Spark has accurate size statistics and can prune reads.

    Materialize an aggregate before joining it back to its input. Both sides of the join then get a new shuffle, which
    adaptive query execution (AQE) needs in order to split skewed partitions.
    """
    spark = rows.sparkSession
    scratch_dir = new_scratch_dir(spark, purpose)
    rows.write.parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


def materialize_split(
    rows: DataFrame, condition: Column, purpose: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize ``rows`` as Parquet in one pass and return two DataFrames: ``condition`` matches and the rest."""
    spark = rows.sparkSession
    flagged_df = rows.withColumn("meets", condition.eqNullSafe(True))
    scratch_dir = new_scratch_dir(spark, purpose)
    prev_max_writers = spark.conf.get(_MAX_CONCURRENT_WRITERS_KEY)
    # Keep both output files open to avoid a sort before the write. Use 3, as reaching the limit also triggers a sort.
    spark.conf.set(_MAX_CONCURRENT_WRITERS_KEY, 3)
    try:
        flagged_df.write.partitionBy("meets").parquet(scratch_dir)
    finally:
        spark.conf.set(_MAX_CONCURRENT_WRITERS_KEY, prev_max_writers)
    stored_df = spark.read.schema(flagged_df.schema).parquet(scratch_dir)
    return stored_df.filter(stored_df.meets).drop("meets"), stored_df.filter(
        ~stored_df.meets
    ).drop("meets")


def task_count(spark: SparkSession) -> int:
    """Return the task count for expensive stages: the configured shuffle partitions, and at least one per core."""
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    )
    return max(
        spark.sparkContext.defaultParallelism,
        *(int(spark.conf.get(key, None) or 1) for key in conf_keys),
    )


def tasks_for(rows: DataFrame, bytes_per_task: int | None = None) -> int:
    """Derive a task count, at least ``task_count``, from the largest file scan or RDD in the plan of ``rows``."""
    tasks = 1
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        node_name = leaf.nodeName()
        if (
            node_name == "LogicalRelation"
            and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
        ):
            tasks = max(
                tasks,
                math.ceil(
                    leaf.relation().sizeInBytes() / (bytes_per_task or BYTES_PER_TASK)
                ),
            )
        elif node_name == "LogicalRDD":
            tasks = max(tasks, leaf.rdd().getNumPartitions())
    return max(task_count(rows.sparkSession), min(tasks, MAX_DERIVED_TASKS))


def round_up_to_cores(spark: SparkSession, tasks: int) -> int:
    """Round ``tasks`` up to a multiple of the core count: on 12 cores, 13 splits take nearly twice as long as 24."""
    cores = spark.sparkContext.defaultParallelism
    return math.ceil(tasks / cores) * cores


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect ``rows`` to the driver as an Arrow table, raising ``ValueError`` if it exceeds ``max_rows``."""
    table = rows.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"{description} has more than {max_rows:,} rows.")
    return table
