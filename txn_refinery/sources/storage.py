"""Lake storage: shared work folders, JSON landing, Parquet tables and file-system checks.

Paths are any Hadoop URI (``file:``, ``hdfs:``, ``s3a:`` ...). File-system calls go through
the JVM's Hadoop ``FileSystem`` so that they work wherever Spark itself can read.
"""

from __future__ import annotations

import bz2
import gzip
import os
import re
import sys
import tempfile
import uuid
from contextlib import suppress
from fnmatch import fnmatch
from itertools import chain, count, groupby, islice
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txn_refinery.operators.quality import is_empty
from txn_refinery.schema import DATE_FOLDERS, LANDED_SCHEMA, RECORD_SCHEMA
from txn_refinery.sources import landing

# Ship this module's file writing to Python workers by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Records per file the upstream producer writes.
PRODUCER_BATCH_SIZE = 50


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as the cluster names it in ``spark.checkpoint.dir``.

    A local-mode session (one machine) without the setting gets a fresh temporary folder; on a
    cluster the setting is required, since a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is unset; point it at a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        base = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def has_nonempty_file(spark: SparkSession, path: str, suffix: str | None = None) -> bool:
    """True when some file below ``path`` has bytes; stops at the first one found."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    files = fs.listFiles(p, True)
    while files.hasNext():
        status = files.next()
        name = status.getPath().getName()
        if name.startswith((".", "_")):
            continue
        if suffix and not name.endswith(suffix):
            continue
        if status.getLen() > 0:
            return True
    return False


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library wrote earlier in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    return bool(fs.rename(s, d))


def replace_file(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file to the place of another one, which readers see either old or new where the file system
    can do so in one step."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    fs, source = _fs(spark, src)
    _, target = _fs(spark, dst)
    if fs.getUri().getScheme() == "file":
        # Hadoop would start processes for each file; like it, take the checksum file along
        old, new = source.toUri().getPath(), target.toUri().getPath()
        os.replace(old, new)
        if os.path.exists(_checksum_file(old)):
            os.replace(_checksum_file(old), _checksum_file(new))
        return
    kind = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = gateway.new_array(kind, 1)
    options[0] = kind.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(source, target, options)


def _checksum_file(path: str) -> str:
    folder, name = os.path.split(path)
    return f"{folder}/.{name}.crc"


def child_paths(spark: SparkSession, path: str) -> list[str]:
    """Paths of the files and folders directly in a folder."""
    fs, p = _fs(spark, path)
    return [status.getPath().toString() for status in fs.listStatus(p)]


def change_suffix(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Rename the files in ``folder`` that end with ``old``."""
    fs, p = _fs(spark, folder)
    for status in fs.listStatus(p):
        path = status.getPath().toString()
        if path.endswith(old) and not rename_path(spark, path, path[: -len(old)] + new):
            raise OSError(f"could not rename {path}")


def files_below(spark: SparkSession, path: str) -> DataFrame:
    """One row per file below ``path``: ``path`` and ``modificationTime``, contents not read."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "modificationTime", "length")
    )


def folder_as_files(spark: SparkSession, path: str | list[str], glob: str | None = None) -> DataFrame:
    """Files below ``path`` (one folder or several) as ``caminho``, ``modificado_em``, ``conteudo`` (UTF-8 text)."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select(
        F.col("path").alias("caminho"),
        F.col("modificationTime").alias("modificado_em"),
        F.decode(F.col("content"), "UTF-8").alias("conteudo"),
    )


def land_json(
    df: DataFrame,
    root: str,
    partition_cols=DATE_FOLDERS,
    max_records_per_file: int | None = PRODUCER_BATCH_SIZE,
) -> str:
    """Append records as JSON Lines under ``<root>/raw/ano=YYYY/mes=MM/dia=DD/``.

    The date columns must already hold zero-padded text. Files are written in parallel, one
    set per task, each capped at ``max_records_per_file`` records (``None`` for no cap).
    Existing files are left as they are. Non-ASCII text is written unescaped and NaN as the
    JSON string ``"NaN"`` (infinities likewise), which ``read_with_fallback`` turns back. Returns the landing folder.
    """
    target = f"{root.rstrip('/')}/raw"
    append_json(df, target, partition_cols, max_records_per_file, {"ignoreNullFields": "false"})
    return target


def append_json(df: DataFrame, target: str, partition_cols=(), max_records_per_file: int | None = None, options=None) -> None:
    """Append records as JSON Lines to a folder, with Spark's JSON ``options``.

    Hadoop's local file system starts several processes for each file it makes. Capped files, which are
    many, are therefore written to a local or mounted folder by the tasks themselves.
    """
    fs, path = _fs(df.sparkSession, target)
    if max_records_per_file and fs.getUri().getScheme() == "file":
        _append_small_files(df, path.toUri().getPath(), partition_cols, int(max_records_per_file), options or {})
        return
    writer = df.write.mode("append").options(**(options or {})).partitionBy(*partition_cols)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    writer.json(target)


def _append_small_files(df: DataFrame, target: str, partition_cols, most: int, options: dict) -> None:
    """Each attempt of a task writes to a folder of its own; when all tasks are done, the files of those
    that succeeded are moved into place, again by tasks. If a record can't be written, ``target`` stays as it was."""
    staging = f"{target}/_landing-{uuid.uuid4().hex}"
    line = F.to_json(F.struct(*[c for c in df.columns if c not in partition_cols]), options)
    rows = df.select(*[F.col(c).cast("string") for c in partition_cols], F.concat(line, F.lit("\n")).alias("_linha"))
    if partition_cols:
        rows = rows.sortWithinPartitions(*partition_cols)

    def write(batches):
        attempt, numbers = uuid.uuid4().hex, count()
        for values, stretches in groupby(_equal_stretches(batches), lambda stretch: stretch[0]):
            folder = "/".join([staging, attempt, *map(_partition_folder, partition_cols, values)])
            os.makedirs(folder, exist_ok=True)
            records = chain.from_iterable(lines.to_pylist() for _, lines in stretches)
            while text := "".join(islice(records, most)):
                with open(f"{folder}/part-{attempt}-{next(numbers):06d}.json", "w", encoding="utf-8", newline="") as file:
                    file.write(text)
        yield pa.RecordBatch.from_arrays([pa.array([attempt])], ["tarefa"])

    os.makedirs(staging)
    try:
        written = [f"{staging}/{attempt}" for (attempt,) in rows.mapInArrow(write, "tarefa string").collect()]
        if written:
            df.sparkSession.sparkContext.parallelize(written, len(written)).foreach(lambda folder: _move_files(folder, target))
    finally:
        remove_path(df.sparkSession, staging)


def _equal_stretches(batches):
    """Stretches of rows that are equal in all columns but the last: those values, and the last column."""
    for batch in batches:
        *keys, lines = batch.columns
        start = 0
        for end in sorted({len(lines)}.union(*[pc.run_end_encode(key).run_ends.to_pylist() for key in keys])):
            if end > start:
                yield tuple(key[start].as_py() for key in keys), lines[start:end]
            start = end


def _move_files(source: str, target: str) -> None:
    """Move all files below ``source`` to the same places below ``target``."""
    for folder, _, files in os.walk(source):
        place = os.path.normpath(f"{target}/{os.path.relpath(folder, source)}")
        os.makedirs(place, exist_ok=True)
        for file in files:
            with suppress(FileNotFoundError):  # a second attempt of the same task has moved it
                os.rename(f"{folder}/{file}", f"{place}/{file}")


#: Names the folder of rows without a value in a partition column.
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _partition_folder(column: str, value: str | None) -> str:
    """The folder of a partition, with its value escaped as Spark expects it."""
    escaped = re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", value or "")
    return f"{column}={escaped or _NO_VALUE}"


def _partition_value(path: str, column: str) -> str | None:
    """The value of a partition column in a file's path."""
    found = re.search(f"/{re.escape(column)}=([^/]*)/", path)
    return unquote(found[1]) if found and found[1] != _NO_VALUE else None


def read_landed(spark: SparkSession, root: str, schema=LANDED_SCHEMA) -> DataFrame:
    """Read ``<root>/raw`` with a fixed schema; the date folders come back as text columns.

    Partition discovery stays on, so filters on ``ano``, ``mes`` and ``dia`` prune folders. To read the
    whole folder, ``read_small_files`` is faster.
    """
    return spark.read.schema(schema).json(f"{root.rstrip('/')}/raw")


#: Tasks for each core that read small files; how many files there are is not known before.
_READERS_A_CORE = 4

#: Characters of a file that a reading task holds at once, about.
_PIECE = 1 << 20

#: How compressed files are opened, by their suffix.
_OPENERS = {".gz": gzip.open, ".bz2": bz2.open}


def read_small_files(spark: SparkSession, folder: str, schema=RECORD_SCHEMA, partition_cols=()) -> DataFrame:
    """Every record of the JSON Lines files below ``folder``, at any depth, however many files there are: the
    fields of ``schema``, the text of the folders named by ``partition_cols``, and ``caminho``, the file.

    Spark takes milliseconds to open a file and plans a task for every few of them, each of which then writes a
    file of its own. In a local or mounted folder the tasks therefore list and open the files themselves.
    """
    fs, path = _fs(spark, folder)
    if not fs.exists(path):
        raise FileNotFoundError(folder)
    if fs.getUri().getScheme() != "file":
        whole = T.StructType([*schema.fields, *[T.StructField(c, T.StringType()) for c in partition_cols]])
        reader = spark.read.schema(whole).option("recursiveFileLookup", str(not partition_cols).lower())
        return reader.json(folder).select(*whole.fieldNames(), F.col("_metadata.file_path").alias("caminho"))

    columns = [*partition_cols, "caminho", "_linhas"]

    def read(batches):
        held, size = [], 0
        for path in chain.from_iterable(batch.column(0).to_pylist() for batch in batches):
            values = [_partition_value(path, c) for c in partition_cols]
            with _OPENERS.get(os.path.splitext(path)[1], open)(path, "rt", encoding="utf-8", errors="replace") as file:
                while lines := "".join(file.readlines(_PIECE)):
                    held.append((*values, path, lines))
                    size += len(lines)
                    if size >= _PIECE:
                        yield _text_batch(held, columns)
                        held, size = [], 0
        if held:
            yield _text_batch(held, columns)

    pieces = _small_files(spark, path.toUri().getPath()).mapInArrow(read, ", ".join(f"`{c}` string" for c in columns))
    lines = pieces.select(*columns[:-1], F.explode(F.split("_linhas", "\n")).alias("_linha")).where(F.trim("_linha") != "")
    return lines.select(F.from_json("_linha", schema).alias("_registro"), *columns[:-1]).select("_registro.*", *columns[:-1])


def _text_batch(rows: list[tuple], columns: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, pa.string()) for values in zip(*rows)], columns)


def _small_files(spark: SparkSession, folder: str) -> DataFrame:
    """Paths of the files below a local or mounted folder that Spark would read, spread over tasks."""

    def fail(error):
        raise error

    def walk(batches):
        for batch in batches:
            for top in batch.column(0).to_pylist():
                for place, folders, files in os.walk(top, onerror=fail):
                    folders[:] = [f for f in folders if f[0] != "." and (f[0] != "_" or "=" in f)]
                    paths = (f"{place}/{file}" for file in files if file[0] not in "._")
                    while some := list(islice(paths, 10_000)):
                        yield pa.RecordBatch.from_arrays([pa.array(some)], ["caminho"])

    listed = spark.createDataFrame([(folder,)], "pasta string").mapInArrow(walk, "caminho string")
    return listed.repartition(_READERS_A_CORE * spark.sparkContext.defaultParallelism, "caminho")


def scan_json_recursive(spark: SparkSession, path: str, schema=None, glob: str | None = None) -> DataFrame:
    """Read every JSON file below ``path`` at any depth, with the schema inferred from all of them.

    A body that starts with ``[`` is one JSON text, on one line or many, and gives a row per
    element; any other body is JSON Lines. With a ``schema``, all files must be JSON Lines, which
    Spark then reads without inference or Python. Folder names do not become columns.
    """
    if schema is not None and glob is None:
        return read_small_files(spark, path, schema).drop("caminho")
    if schema is not None:
        return spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).schema(schema).json(path)
    body = F.col("conteudo")
    texts = F.when(F.ltrim(F.regexp_replace(body, r"^\s+", "")).startswith("["), F.array(body)).otherwise(F.split(body, "\n"))
    texts = folder_as_files(spark, path, glob).select(F.explode(texts).alias("t")).where(F.trim("t") != "")
    # Spark's reader takes a dataset of strings, which Python has no type for
    strings = getattr(texts._jdf, "as")(spark.sparkContext._jvm.org.apache.spark.sql.Encoders.STRING())
    return DataFrame(spark.read._jreader.json(strings), spark)


def read_with_fallback(spark: SparkSession, path: str, fallback: DataFrame) -> tuple[DataFrame, bool, DataFrame | None]:
    """Read bronze JSON below ``path``, or ``fallback`` when the source is missing or holds no record.

    Returns ``(records, fallback_used, rejected)``. Files go through the validated read, so one bad
    record never costs the good ones beside it; ``rejected`` holds its raw text. A source whose
    items are all rejected raises, so a broken feed never silently becomes the fallback table.
    """
    fallback = fallback.select(*RECORD_SCHEMA.fieldNames())
    if not has_nonempty_file(spark, path):
        return fallback, True, None
    items = landing.parse_files(folder_as_files(spark, path), own_files=True)
    records = landing.good_records(items).drop("arquivo")
    if not is_empty(records):
        return records, False, landing.rejected_items(items)
    if is_empty(items):
        return fallback, True, None
    raise ValueError(f"no JSON record under {path} could be parsed")


def replace_table(df: DataFrame, path: str, partition_cols=()) -> None:
    """Overwrite a Parquet table (Snappy). With partition columns only the touched partitions
    are replaced when the session's ``partitionOverwriteMode`` is dynamic."""
    writer = df.write.mode("overwrite")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_cols) -> None:
    """Replace only the partitions present in ``df``; every other partition keeps its files."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def latest_file(spark: SparkSession, path: str, glob: str = "*.json") -> str | None:
    """Path of the most recently modified file below ``path``, ties broken by the greater path."""
    fs, folder = _fs(spark, path)
    if fs.getUri().getScheme() == "file":

        def times(batches):
            for batch in batches:
                paths = [p for p in batch.column(0).to_pylist() if fnmatch(os.path.basename(p), glob)]
                newest = max(((os.stat(p).st_mtime_ns, p) for p in paths), default=None)
                if newest:
                    yield pa.RecordBatch.from_pylist([{"quando": newest[0], "p": f"file:{newest[1]}"}])

        found = _small_files(spark, folder.toUri().getPath()).mapInArrow(times, "quando bigint, p string")
        return found.select(F.max_by("p", F.struct("quando", "p"))).first()[0]
    row = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(path)
        .select(F.max_by("path", F.struct("modificationTime", "path")).alias("p"))
        .first()
    )
    return row["p"] if row else None
