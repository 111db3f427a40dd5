"""A folder of Parquet tables, each kept by the value of one partition column.

A write puts its files in a new version folder and then publishes it with a small
numbered manifest, which names the current folder of every partition value and the
load it came from.  The manifest is the only thing that changes, and it appears as
a whole: a job that fails or is stopped at any point leaves the previous table in
place, readers never see half a write, and a result that is still being read keeps
its files.

Superseded versions written by the same process are deleted once
``KEPT_VERSIONS`` newer ones of their partition exist.  Versions left by earlier
processes stay until the storage's own retention removes them.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION_COLUMN = "snapshot_date"
VERSION_COLUMN = "table_version"
KEPT_VERSIONS = 5

# Version folders that this process wrote, oldest first, by table folder and partition value.
_written: dict[tuple[str, str], list[str]] = defaultdict(list)
_publishing = threading.Lock()


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _value(text: str) -> dt.date | int:
    return int(text) if text.lstrip("-").isdigit() else dt.date.fromisoformat(text)


class TableStore:
    """Parquet tables under ``root``, one sub-folder per table, partitioned by date (or bucket)."""

    def __init__(self, spark: SparkSession, root: str, partition_column: str = PARTITION_COLUMN):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_column = partition_column

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path

    # --- manifests -------------------------------------------------------------

    def _manifests(self, name: str) -> list[str]:
        fs, folder = self._fs_path(f"{self.path(name)}/_manifests")
        if not fs.exists(folder):
            return []
        return sorted(f.getPath().getName() for f in fs.listStatus(folder) if f.getPath().getName().endswith(".json"))

    def _manifest(self, name: str) -> dict | None:
        """The newest readable manifest; one cut short by a stop is passed over."""
        for file in reversed(self._manifests(name)):
            fs, path = self._fs_path(f"{self.path(name)}/_manifests/{file}")
            stream = fs.open(path)
            try:
                return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            except ValueError:
                continue
            finally:
                stream.close()
        return None

    def _publish(self, name: str, parts: dict[str, dict], schema: T.StructType) -> None:
        """Make ``parts`` the current versions of their partition values, all at once."""
        with _publishing:
            current = self._manifest(name) or {"parts": {}}
            manifest = {"schema": schema.jsonValue(), "parts": {**current["parts"], **parts}}
            last = self._manifests(name)
            number = int(last[-1].split(".")[0]) + 1 if last else 0
            # Creating without overwriting fails if another writer took the number.
            fs, path = self._fs_path(f"{self.path(name)}/_manifests/{number:012d}.json")
            out = fs.create(path, False)
            try:
                out.write(bytearray(json.dumps(manifest).encode()))
            finally:
                out.close()
            self._expire(name, parts)

    def _expire(self, name: str, parts: dict[str, dict]) -> None:
        for value, part in parts.items():
            versions = _written[self.path(name), value]
            versions.append(part["folder"])
            while len(versions) > KEPT_VERSIONS:
                fs, folder = self._fs_path(f"{self.path(name)}/{versions.pop(0)}")
                fs.delete(folder, True)

    # --- writing ---------------------------------------------------------------

    def write(self, name: str, df: DataFrame, snapshot_date: str | dt.date, load_id: str | None = None,
              expected_rows: int | None = None) -> int:
        """Replace the ``snapshot_date`` partition of ``name`` with ``df``; return its rows.

        ``load_id`` is stored with the data.  With ``expected_rows`` a different
        count raises ``ValueError`` before anything is replaced.
        """
        day = as_date(snapshot_date)
        observation = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
        folder = f"{VERSION_COLUMN}={uuid.uuid4().hex}/{self.partition_column}={day}"
        (df.observe(observation, F.count(F.lit(1)).alias("rows"))
         .write.mode("errorifexists").parquet(f"{self.path(name)}/{folder}"))
        rows = int(observation.get["rows"])
        if expected_rows is not None and rows != expected_rows:
            raise ValueError(f"{name} of {day}: {rows} rows to load, {expected_rows} expected")
        schema = T.StructType([*df.schema.fields, T.StructField(self.partition_column, T.DateType())])
        self._publish(name, {str(day): {"folder": folder, "rows": rows, "load_id": load_id}}, schema)
        return rows

    def write_dated(self, name: str, df: DataFrame, load_ids: dict | None = None, empty: tuple = ()) -> None:
        """Replace, for every value of ``df``'s partition column, that partition; all switch together.

        ``empty`` names partitions to empty in the same step, ``load_ids`` the load of each value.
        """
        version = f"{VERSION_COLUMN}={uuid.uuid4().hex}"
        df.write.mode("errorifexists").partitionBy(self.partition_column).parquet(f"{self.path(name)}/{version}")
        fs, folder = self._fs_path(f"{self.path(name)}/{version}")
        prefix = f"{self.partition_column}="
        values = [f.getPath().getName()[len(prefix):] for f in fs.listStatus(folder) if f.getPath().getName().startswith(prefix)]
        loads = {str(value): load for value, load in (load_ids or {}).items()}
        parts = {str(value): {"folder": f"{version}/{prefix}{value}", "rows": 0, "load_id": loads.get(str(value))} for value in empty}
        parts |= {value: {"folder": f"{version}/{prefix}{value}", "rows": None, "load_id": loads.get(value)} for value in values}
        if parts:
            self._publish(name, parts, df.schema)

    # --- reading ---------------------------------------------------------------

    def exists(self, name: str) -> bool:
        return self._manifest(name) is not None

    def load_ids(self, name: str) -> dict[dt.date | int, str | None]:
        """The load each stored partition value came from, emptied ones included."""
        manifest = self._manifest(name)
        return {_value(value): part["load_id"] for value, part in manifest["parts"].items()} if manifest else {}

    def _read(self, name: str, values: list | None = None) -> DataFrame:
        manifest = self._manifest(name)
        if manifest is None:
            raise FileNotFoundError(f"table {name!r} has no data under {self.root}")
        schema = T.StructType.fromJson(manifest["schema"])
        folders = [f"{self.path(name)}/{part['folder']}" for value, part in manifest["parts"].items()
                   if part["rows"] != 0 and (values is None or _value(value) in values)]
        if not folders:
            return self.spark.createDataFrame([], schema)
        with_version = T.StructType([*schema.fields, T.StructField(VERSION_COLUMN, T.StringType())])
        return (self.spark.read.schema(with_version).option("basePath", self.path(name)).parquet(*folders)
                .select(*(F.col(f"`{field.name}`") for field in schema.fields)))

    def read_all(self, name: str, values: list | None = None) -> DataFrame:
        """Every partition of a table, or those of ``values``, with the partition column."""
        return self._read(name, values)

    def dates(self, name: str) -> list[dt.date]:
        """Stored partition values, ascending, those without rows included (no data is read)."""
        return sorted(self.load_ids(name))

    def latest_date(self, name: str) -> dt.date | None:
        dates = self.dates(name)
        return dates[-1] if dates else None

    def read(self, name: str, snapshot_date: str | dt.date | None = None) -> DataFrame:
        """One date of a table (the greatest by default), without the date column."""
        day = as_date(snapshot_date) if snapshot_date is not None else self.latest_date(name)
        return self._read(name, [day]).drop(self.partition_column)
