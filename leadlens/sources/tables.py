"""Readers and writers for input and stage tables.

Parquet is the default storage format. Headed CSV and JSON Lines are supported
for hand-offs to other tools (a spreadsheet, the relationship-manager console);
both are always read back with a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from leadlens.sources.schemas import INPUT_SCHEMAS

# Spaces around values stay, and times keep their microseconds.
CSV_OPTIONS = {
    "header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str = "parquet") -> DataFrame:
    """Scan ``path`` with a declared schema.

    CSV must carry a header row, by which columns are found, and uses ``"`` for
    quoting and escaping. An empty field is null, a quoted empty field an empty text,
    and quoted fields may hold line breaks. JSON is one object per line. Parquet columns are matched by name, so extra
    columns in the files are pruned away and missing ones read as null.
    """
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        named = spark.read.options(**CSV_OPTIONS).csv(path).columns
        types = {f.name: f for f in schema}
        in_file = T.StructType([types.get(c, T.StructField(c, T.StringType())) for c in named])
        return (spark.read.schema(in_file).options(**CSV_OPTIONS, nullValue="\0", multiLine=True, mode="FAILFAST")
                .csv(path).select(*schema.names))
    if fmt == "json":
        return reader.option("mode", "FAILFAST").json(path)
    raise ValueError(f"unsupported format {fmt!r}")


def read_input(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One of the six input tables, stored as ``<tables_dir>/<name>.<fmt>``."""
    return read_table(spark, f"{tables_dir.rstrip('/')}/{name}.{fmt}", INPUT_SCHEMAS[name], fmt)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                columns: list[str] | None = None, partition_by: list[str] | None = None) -> None:
    """Write the chosen columns of ``df`` to ``path``."""
    if columns:
        df = df.select(*columns)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        # Doubles are written with Java's shortest round-trip form, so a
        # read-back with the same schema restores every value bit for bit.
        writer.options(**CSV_OPTIONS).csv(path)
    elif fmt == "json":
        write_json_lines(df, path, mode=mode)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One JSON object per row; null fields are written as ``null``, not omitted."""
    df.write.mode(mode).option("ignoreNullFields", False).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return read_table(spark, path, schema, fmt="json")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether the file or folder exists in the store that its path names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
