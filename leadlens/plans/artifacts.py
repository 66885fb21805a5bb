"""Fitted-model store, run folders and stage-completion markers in the shared work folder.

Every fitted model is saved to a folder of its own and entered in an index under
a key made of its kind, its parameters and the files of its source tables. A job that only
scores loads the newest model of its key; a job that trains always fits. Nothing
stored is ever replaced.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from leadlens.session import work_root
from leadlens.sources.tables import path_exists

_loaded: dict[str, PipelineModel] = {}


def source_key(spark: SparkSession, tables_dir: str, names: list[str]) -> str:
    """Fingerprint of the tables' files (path, size and time of change); no column is read."""
    parts = []
    for name in names:
        # One row per file; without the column of their content, files are listed and not opened.
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
                 .load(f"{tables_dir.rstrip('/')}/{name}.parquet").select("path", "length", "modificationTime"))
        row = files.agg(F.count(F.lit(1)).alias("n"),
                        F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)")).alias("h")).first()
        parts.append(f"{name}-{row['n']}-{row['h']}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:20]


def _index(spark: SparkSession, kind: str, key: str) -> str:
    return f"{work_root(spark)}/leadlens/index/{kind}-{hashlib.sha1(key.encode()).hexdigest()[:20]}"


def enter(spark: SparkSession, kind: str, key: str, folder: str) -> None:
    """Make ``folder`` the newest one of this kind and key."""
    (spark.createDataFrame([(folder,)], "folder string").withColumn("entered", F.current_timestamp())
     .write.mode("append").parquet(_index(spark, kind, key)))


def newest(spark: SparkSession, kind: str, key: str) -> str | None:
    """The folder entered last under this kind and key, if any."""
    if not path_exists(spark, f"{_index(spark, kind, key)}/_SUCCESS"):
        return None
    row = spark.read.parquet(_index(spark, kind, key)).orderBy(F.desc("entered")).first()
    return row["folder"] if row else None


def fitted(spark: SparkSession, kind: str, key: str, fit: Callable[[], PipelineModel],
           train: bool, stored: str | None = None) -> tuple[PipelineModel, str]:
    """The newest stored model of this key, or a new one if there is none or ``train`` is set; and its folder.

    ``stored`` names the folder of one particular model to load instead.
    """
    path = stored or (None if train else newest(spark, kind, key))
    if path is None:
        path = f"{work_root(spark)}/leadlens/models/{kind}-{uuid.uuid4().hex}"
        _loaded[path] = fit()
        _loaded[path].save(path)
        enter(spark, kind, key, path)
    elif path not in _loaded:
        _loaded[path] = PipelineModel.load(path)
    return _loaded[path], path


def stage_done(spark: SparkSession, folder: str) -> bool:
    """Whether a stage table at ``folder`` was written completely (Spark's _SUCCESS marker)."""
    return path_exists(spark, f"{folder}/_SUCCESS")
