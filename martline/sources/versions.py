"""Tables that are replaced as a whole without ever being unreadable.

A table is a folder of numbered versions. A new version is written beside the
current one and counts only once it is complete, which Spark marks with a
``_SUCCESS`` file. A refresh that fails leaves the table as it was.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

#: Versions that this process wrote, oldest first, by table folder.
_written: dict[str, list[str]] = {}

#: How many of them stay, so that plans built on the one before still run.
KEPT = 2


def _folders(spark: SparkSession, path: str) -> dict[int, bool]:
    """The version numbers in a table folder, and whether each is complete."""
    try:
        jvm = spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(path)
        fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        complete = lambda name: fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{name}/_SUCCESS"))
    except AttributeError:
        # Without a local JVM gateway only local paths can be inspected.
        local = path.removeprefix("file:")
        names = os.listdir(local) if os.path.isdir(local) else []
        complete = lambda name: os.path.exists(f"{local}/{name}/_SUCCESS")
    return {int(n[1:]): complete(n) for n in names if n[:1] == "v" and n[1:].isdigit()}


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version, if there is any."""
    complete = [number for number, done in _folders(spark, path).items() if done]
    return f"{path}/v{max(complete):06d}" if complete else None


def superseded_versions(spark: SparkSession, path: str, keep: int = KEPT) -> list[str]:
    """Folders of versions that the ``keep`` newest complete ones replace, oldest first.

    Whichever run wrote them, nothing reads them any more once its plans have
    ended. They are only listed: removing them is up to the folder's owner.
    """
    if keep < 1:
        raise ValueError("at least one version has to stay")
    found = _folders(spark, path)
    newest = sorted(number for number, done in found.items() if done)[-keep:]
    return [f"{path}/v{number:06d}" for number in sorted(found) if len(newest) == keep and number < newest[0]]


def replace_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as the table's new version.

    Of the versions that this process wrote, the last two stay; those of other
    runs are left to the owner of the folder.
    """
    spark = df.sparkSession
    version = f"{path}/v{max(_folders(spark, path), default=0) + 1:06d}"
    df.write.parquet(version)
    own = _written.setdefault(path, [])
    own.append(version)
    while len(own) > KEPT:
        _remove(spark, own.pop(0))


def _remove(spark: SparkSession, version: str) -> None:
    context = getattr(spark, "_jsc", None)
    if context is not None:
        folder = spark._jvm.org.apache.hadoop.fs.Path(version)
        folder.getFileSystem(context.hadoopConfiguration()).delete(folder, True)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The table's current version; ``FileNotFoundError`` if it has none."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete version of the table at {path}")
    return spark.read.parquet(version)
