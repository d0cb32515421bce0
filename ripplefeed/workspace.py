"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ripplefeed.folder import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the folder accessible to all executors. Only local mode may fall back to a temporary directory."""
    path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not path:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ripplefeed-"))
        path = spark.sparkContext.getCheckpointDir()
    return Folder(spark, path)


def get_work_folder(spark: SparkSession, path: str | None = None) -> Folder:
    """Return the folder at `path`, which holds a job's state from earlier runs, or a new one if no path is given."""
    return (
        Folder(spark, path)
        if path
        else get_shared_folder(spark) / f"ripplefeed-{uuid4().hex}"
    )


def materialize(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write `df` to Parquet and read it back for reuse. Defaults to a new location in the shared folder.

    The table survives executor loss, and Spark plans later joins using its actual size.
    """
    path = (folder or get_work_folder(df.sparkSession)).path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
