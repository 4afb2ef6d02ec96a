"""Files landing in a folder as a Structured Streaming source.

Spark's own file stream source skips empty files and names starting with ``_``
or ``.``, and ignores files older than ``maxFileAge``.  This source (a Python data
source) delivers every file once, whatever its name, size or age:

* ``latestOffset`` lists the watched folder and appends the files not seen before
  to a discovery log (one new log file per discovery, written atomically) kept
  beside the query checkpoint; the offset is the number of files discovered;
* a micro-batch between two offsets reads exactly the log entries between them,
  so a batch replayed after a restart reads the same files;
* files are read in tasks, a bounded number of files per partition.

With a file sink (whose commit log makes its output exactly once) the table
receives each landed file exactly once across restarts.  The driver keeps the
list of discovered paths, as Spark's file source keeps its seen-file map.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

FORMAT = "lineforge_landed_files"
FILES_SCHEMA = "path STRING, modified TIMESTAMP, length BIGINT, content BINARY"
FILES_PER_PARTITION = 64


def _fs(uri: str):
    # Kept free of package imports: the reader runs in Python processes that only
    # receive this module's code, not the installed package.
    from pyarrow import fs as pafs

    if "://" not in uri and not uri.startswith("file:"):
        return pafs.LocalFileSystem(), uri
    if uri.startswith("file:") and not uri.startswith("file://"):
        return pafs.LocalFileSystem(), uri[len("file:"):]
    # Hadoop's names for S3; Arrow knows the service as s3.
    return pafs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))


class LandedFiles(DataSource):
    """Options: ``path`` (watched folder), ``discoveryLog`` (folder for the discovery log),
    ``filesPerPartition`` (files read per task, default 64)."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return FILES_SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _LandedFilesReader(self.options)


class _LandedFilesReader(DataSourceStreamReader):
    def __init__(self, options) -> None:
        self.root = options["path"]
        self.log = options["discoveryLog"]
        self.per_partition = int(options.get("filesPerPartition", FILES_PER_PARTITION))
        self._known: list[str] = []
        self._read_logs: set[str] = set()

    def _refresh(self) -> None:
        from pyarrow import fs as pafs

        fs, base = _fs(self.log)
        fs.create_dir(base, recursive=True)
        names = sorted(info.path for info in fs.get_file_info(pafs.FileSelector(base))
                       if info.type == pafs.FileType.File and info.path.endswith(".json"))
        for name in names:
            if name not in self._read_logs:
                with fs.open_input_stream(name) as stream:
                    self._known.extend(json.loads(stream.readall().decode("utf-8")))
                self._read_logs.add(name)

    def _listing(self) -> list[str]:
        from pyarrow import fs as pafs

        fs, base = _fs(self.root)
        root = base.rstrip("/")
        infos = fs.get_file_info(pafs.FileSelector(root, recursive=True, allow_not_found=True))
        return sorted(info.path[len(root):] for info in infos
                      if info.type == pafs.FileType.File)

    def initialOffset(self) -> dict:
        return {"files": 0}

    def latestOffset(self) -> dict:
        self._refresh()
        seen = set(self._known)
        fresh = [path for path in self._listing() if path not in seen]
        if fresh:
            fs, base = _fs(self.log)
            final = f"{base.rstrip('/')}/{len(self._known):020d}.json"
            tmp = f"{base.rstrip('/')}/.{len(self._known):020d}.json.tmp"
            with fs.open_output_stream(tmp) as stream:
                stream.write(json.dumps(fresh).encode("utf-8"))
            fs.move(tmp, final)
            self._refresh()
        return {"files": len(self._known)}

    def partitions(self, start: dict, end: dict):
        self._refresh()
        chosen = self._known[start["files"]:end["files"]]
        size = self.per_partition
        return [InputPartition({"root": self.root, "paths": chosen[i:i + size]})
                for i in range(0, len(chosen), size)]

    def read(self, partition):
        import datetime

        from pyarrow import fs as pafs

        fs, base = _fs(partition.value["root"])
        root = base.rstrip("/")
        for rel in partition.value["paths"]:
            info = fs.get_file_info(root + rel)
            if info.type != pafs.FileType.File:
                raise FileNotFoundError(f"{root + rel} was discovered but is gone; the stream stops so that no file is lost unseen")
            with fs.open_input_stream(root + rel, compression=None) as stream:
                data = stream.readall()
            modified = datetime.datetime.fromtimestamp(info.mtime_ns // 1000 / 1e6, tz=datetime.timezone.utc)
            yield (rel, modified, len(data), bytes(data))

    def commit(self, end: dict) -> None:
        pass


def landed_files(spark: SparkSession, watch_dir: str, discovery_log: str) -> DataFrame:
    """The files landing under ``watch_dir`` as a streaming DataFrame."""
    spark.dataSource.register(LandedFiles)
    return (spark.readStream.format(FORMAT)
            .option("path", watch_dir)
            .option("discoveryLog", discovery_log)
            .load())


def start_file_ingest_stream(spark: SparkSession, watch_dir: str, table: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Stream every file landing under ``watch_dir`` into the Parquet table ``table``."""
    from lineforge.sources.paths import check_disjoint

    check_disjoint(spark, watch_dir, table)
    files = landed_files(spark, watch_dir, checkpoint.rstrip("/") + "/discovered")
    writer = (files.writeStream.format("parquet")
              .option("path", table)
              .option("checkpointLocation", checkpoint.rstrip("/") + "/query")
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
