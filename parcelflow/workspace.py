"""Where jobs write intermediate tables.

Jobs that read decoded records more than once write them once, narrow, into the
shared folder named by ``spark.checkpoint.dir`` and read them back.  That cuts
the lineage (a lost executor costs a re-read, not a re-parse of the raw JSON)
and decodes each message exactly once.

On a cluster the folder must be set by the session.  Only a local-mode session
without the setting gets a fresh folder of its own, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def scratch_root(spark: SparkSession) -> str:
    """The shared intermediate-data folder of this session."""
    root = spark.conf.get(_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {_CONF} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="parcelflow-")
    spark.conf.set(_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the scratch folder."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the scratch folder and return a reader of it."""
    spark = df.sparkSession
    path = new_path(spark, label)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote itself."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, which run its functions
    on texts and windows.  The package is zipped on the driver
    and distributed with ``addPyFile``; a package installed on the workers needs
    no shipping, and this is a no-op after the first call per application."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    # The zip is a driver-side artifact: addPyFile serves it to the executors.
    out_dir = tempfile.mkdtemp(prefix="parcelflow-pkg-")
    zpath = os.path.join(out_dir, "parcelflow.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zpath)
    _SHIPPED.add(app)

