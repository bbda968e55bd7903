"""Writers for the published outputs.

Every writer is an action on a DataFrame that Spark runs in parallel; no
rows pass through the driver. Outputs that readers depend on are published
with :func:`publish`, which writes into a fresh version folder and then
switches a small pointer file, so a reader never sees half an output and a
stopped run leaves the previous version in place.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINTER_FILE = "_CURRENT"


def _csv_field(f: T.StructField, null: str) -> Column:
    """A column's text in a CSV line. Texts that could be taken for something else are quoted."""
    value = F.to_json(f.name) if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) else F.col(f.name).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    plain = ~value.isin("", null) & ~value.rlike(r'[",\r\n]|^\s|\s$')
    return F.when(value.isNull(), F.lit(null)).when(plain, value).otherwise(quoted)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", null: str = "NA") -> None:
    """CSV with a header in every file; nulls are written as ``null`` without quotes.

    Texts that are empty or read like ``null`` are quoted, and so are those
    with commas, quotes, line breaks or outer spaces. A null and the text
    ``NA`` therefore differ, as do a null and an empty text. Arrays, maps and
    structs are written as JSON text.
    """
    header = ",".join(f'"{c}"' if set(c) & set(',"\n') else c for c in df.columns)
    line = F.concat_ws(",", *[_csv_field(f, null) for f in df.schema.fields])
    # The lower bits of the id count the rows of a task, which writes one file.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    lines = df.select(F.when(first, F.concat(F.lit(header + "\n"), line)).otherwise(line).alias("value"))
    lines.write.mode(mode).text(path)
    if df.sparkSession.read.text(path).isEmpty():
        df.sparkSession.createDataFrame([(header,)], "value string").write.mode("append").text(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite") -> None:
    """Parquet, optionally partitioned so that readers prune by the partition columns."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_lines(df: DataFrame, column: str, path: str, mode: str = "overwrite") -> None:
    """One text line per row from a single string column (newline-delimited JSON and the like)."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)


# -- versioned publishing ----------------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Contents of a small metadata file, or None when it does not exist."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file next to its target and rename it into place."""
    fs, p, jvm = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    # Replaces the target in one step, so that there is always one to read.
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(tmp), fs.makeQualified(p), options)


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the published version of an output, or None before the first publish."""
    pointer = read_text_file(spark, f"{root.rstrip('/')}/{POINTER_FILE}")
    if not pointer:
        return None
    return json.loads(pointer)["path"]


def publish(spark: SparkSession, root: str, version: str, fingerprint: str = "") -> None:
    """Make ``version`` the current folder of the output at ``root``, in one step."""
    if current_version(spark, root) != version:
        write_text_file_atomically(spark, f"{root}/{POINTER_FILE}",
                                   json.dumps({"path": version, "fingerprint": fingerprint}))


def fingerprint_inputs(spark: SparkSession, paths: list[str], salt: str = "") -> str:
    """Hash of the input files' names, sizes and modification times, to detect unchanged inputs."""
    parts = [salt]
    for path in sorted(paths):
        fs, p, _ = _fs(spark, path)
        if not fs.exists(p):
            parts.append(f"{path}:missing")
            continue
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha256("\n".join(parts).encode("utf-8")).hexdigest()
