"""The tables of a catalog as Spark tables in shared storage, replaced together.

Every store object writes its tables to two folders of its own in turn, never to
the one in use, and all tables of a run take the place of the old ones when it
adds one small file to the folder ``current``, whose newest file says what folder
of each table is in use.  So readers never see half a run, and runs at the same
time don't write over each other's files: the last one to finish is in use, and
what the others wrote stays readable.  Folders that the newest file doesn't name
can be deleted once nothing reads from them.

Tables with the catalog key are bucketed by it, so joining them on the key needs
no shuffle.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee.schema import KEY
from marquee.session import new_run_id

BUCKETS_CONF = "marquee.store.buckets"


def bucket_count(spark: SparkSession) -> int:
    """Buckets of a written table: ``marquee.store.buckets``, else the cluster's parallelism, at least 8."""
    return int(spark.conf.get(BUCKETS_CONF, None) or max(8, spark.sparkContext.defaultParallelism))


class TableStore:
    """A set of tables under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._records = self._hadoop.Path(f"{self.root}/current")
        self._files = self._records.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        self._run = new_run_id()
        self._put_in_use: dict[str, dict] = {}

    def current(self) -> dict:
        """What is in use: for each table its folder, buckets and schema; for each stream its last micro-batch."""
        newest = self._newest()
        if newest is None:
            return {"tables": {}, "streams": {}}
        return json.loads(self.spark.read.text(f"{self.root}/current/{newest}", wholetext=True).first().value)

    def _newest(self) -> str | None:
        if not self._files.exists(self._records):
            return None
        return max((file.getPath().getName() for file in self._files.listStatus(self._records)), default=None)

    def write(self, name: str, df: DataFrame, spread: bool = True) -> dict:
        """Write a table's next version and return its entry for ``replace``.

        ``spread=False`` saves the shuffle where ``df`` is read from a table in
        the same buckets.
        """
        used = (self.current()["tables"] | self._put_in_use).get(name, {}).get("folder", "")
        side = "b" if used.startswith(f"{self.root}/{name}/a/") else "a"
        entry = {"folder": f"{self.root}/{name}/{side}/{self._run}", "buckets": 0, "schema": df.schema.json()}
        writer = df.write
        if set(KEY) <= set(df.columns):
            entry["buckets"] = bucket_count(self.spark)
            writer = (df.repartition(entry["buckets"], *KEY) if spread else df).write.bucketBy(entry["buckets"], *KEY).sortBy(*KEY)
        writer.mode("overwrite").option("path", entry["folder"]).saveAsTable(self._table_name(entry))
        return entry

    def replace(self, written: dict[str, dict], streams: dict[str, int] | None = None) -> None:
        """Put all written tables in use at once; ``streams`` names the micro-batch of a stream that they take in."""
        now = self.current()
        record = {"tables": now["tables"] | written, "streams": now["streams"] | (streams or {})}
        number = int((self._newest() or "0").split("-")[0]) + 1
        name = f"{number:012d}-{new_run_id()}.json"
        draft = self._hadoop.Path(f"{self.root}/drafts/{name}")
        out = self._files.create(draft, True)
        out.write(bytearray(json.dumps(record).encode()))
        out.close()
        self._files.mkdirs(self._records)
        # Records are added, never changed, so a reader finds a whole one at any time.
        if not self._files.rename(draft, self._hadoop.Path(f"{self.root}/current/{name}")):
            raise OSError(f"can't put {name} in use under {self.root}")
        self._put_in_use |= {name: entry for name, entry in written.items() if entry["folder"].endswith(self._run)}

    def read(self, name: str, written: dict[str, dict] | None = None) -> DataFrame:
        """A table in use, or the version in ``written`` if it is there."""
        tables = self.current()["tables"] | (written or {})
        if name not in tables:
            raise KeyError(f"no table {name!r} under {self.root}")
        entry = tables[name]
        # A table's files may have changed since this session last saw it, so it is declared anew.
        schema = T.StructType.fromJson(json.loads(entry["schema"]))
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
        buckets = f"CLUSTERED BY ({', '.join(KEY)}) SORTED BY ({', '.join(KEY)}) INTO {entry['buckets']} BUCKETS" if entry["buckets"] else ""
        table = self._table_name(entry)
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {buckets} LOCATION '{entry['folder']}'")
        return self.spark.table(table)

    @staticmethod
    def _table_name(entry: dict) -> str:
        """The name under which Spark's catalog knows a version, one for each folder."""
        return f"marquee_{hashlib.sha256(entry['folder'].encode()).hexdigest()[:24]}"
