"""Session-level settings the jobs read: the shared work folder.

Jobs that write tables or streaming state place them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared filesystem on a cluster),
unless ``spark.tickframe.outputRoot`` names another one.  Nothing here picks a
machine-local folder.
"""

import hashlib

from pyspark.sql import SparkSession

OUTPUT_ROOT_CONF = "spark.tickframe.outputRoot"


class NoSharedFolderError(RuntimeError):
    """Neither an output root nor a checkpoint folder is configured."""


def shared_folder(spark: SparkSession) -> str:
    """The configured output root, else the cluster's checkpoint folder."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise NoSharedFolderError(
            f"set {OUTPUT_ROOT_CONF} or spark.checkpoint.dir to a folder every executor can reach"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one input folder, under the shared folder.

    The same job over the same input always maps to the same folder, so a
    rerun replaces its earlier output and a restarted stream finds its
    checkpoint.
    """
    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_folder(spark)}/tickframe/{job}/{tag}"
