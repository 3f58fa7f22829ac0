"""Parquet warehouse store: appended changes, merged on read, visible together.

Every run (a whole load or one micro-batch) appends to each table a part with
only its new, changed and removed rows. Reading a table takes the newest row of
each key. When a table has many parts, the latest ones are merged, so a small
batch writes about its own size and the number of parts stays bounded.

A run ends with a small manifest that names the parts of every table and their
row counts. A run that stops before that leaves nothing visible. The next run
always builds on the newest manifest, while readers see the newest released one;
a run is released at once unless its caller decides later, after checks.
Files go through Hadoop's FileSystem API, so the same code works on local disk,
HDFS or object stores.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.layout import LAYOUTS, store_buckets

PART, BUCKET = "_tw_part", "_tw_bucket"
# The run that wrote a row, and the row's effect on the table's size: 1 new, 0 replaced, -1 removed.
RUN, CHANGE = "_tw_run", "_tw_change"
MAX_PARTS = 8


def bucket_of(key: str, buckets: int) -> Column:
    """Hash bucket of a key column: pmod(xxhash64(key), buckets)."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def first_to_merge(sizes: list[int]) -> int:
    """From which part on to merge: the first that isn't much larger than all later ones together."""
    return next((i for i in range(len(sizes) - 2) if sizes[i] <= 2 * sum(sizes[i + 1 :])), len(sizes) - 2)


class StoredTables:
    """The tables as one run left them, read together whatever is published meanwhile."""

    def __init__(self, store: WarehouseStore, manifest: dict | None):
        self.store, self.spark = store, store.spark
        self.manifest = manifest or {"number": 0, "tables": {}, "whole": {}, "counts": {}, "buckets": store_buckets(store.spark)}
        self.buckets = self.manifest["buckets"]

    def files(self, name: str, parts: list[dict], buckets: set[int] | None) -> DataFrame:
        """All rows of the given parts, with the store's own columns."""
        layout = LAYOUTS[name]
        if not parts:
            return self.spark.createDataFrame([], f"{layout.schema}, {RUN} bigint, {CHANGE} int")
        folders = f", {PART} string" + (f", {BUCKET} int" if layout.bucket_key else "")
        reader = self.spark.read.schema(f"{layout.schema}, {RUN} bigint, {CHANGE} int{folders}").option("basePath", self.store.table_folder(name))
        found = reader.parquet(*(part["path"] for part in parts))
        return (found if buckets is None else found.where(F.col(BUCKET).isin(sorted(buckets)))).drop(PART, BUCKET)

    def rows(self, name: str, parts: list[dict], buckets: set[int] | None = None) -> DataFrame:
        """The newest row of every key in the given parts, with the store's own columns."""
        key = LAYOUTS[name].row_key
        first = self.files(name, parts[:1], buckets)
        if key is None or len(parts) < 2:
            return self.files(name, parts, buckets)
        # Later parts are small, so the first one is only rid of their keys, not grouped.
        values = F.struct(*(c for c in first.columns if c != key))
        later = self.files(name, parts[1:], buckets).groupBy(key).agg(F.max_by(values, RUN).alias("newest")).select(key, "newest.*")
        return first.join(later.select(key), key, "left_anti").unionByName(later)

    def read(self, name: str, buckets: set[int] | None = None, with_run: bool = False) -> DataFrame:
        """A table's rows, optionally of some buckets only, or with the number of the run that wrote each (run_no)."""
        if name in self.manifest["whole"]:
            return self.spark.read.parquet(self.manifest["whole"][name])
        found = self.rows(name, self.manifest["tables"].get(name, []), buckets).where(F.col(CHANGE) >= 0)
        return found.withColumnRenamed(RUN, "run_no").drop(CHANGE) if with_run else found.drop(RUN, CHANGE)

    __getitem__ = read

    def buckets_of(self, wanted: dict[str, tuple[DataFrame, str]]) -> dict[str, set[int]]:
        """Several bucket sets in one job: {tag: (rows, key column)} -> {tag: buckets}. At most all buckets reach the driver."""
        parts = None
        for tag, (rows, key) in wanted.items():
            part = rows.where(F.col(key).isNotNull()).select(F.lit(tag).alias("tag"), bucket_of(key, self.buckets).alias("bucket"))
            parts = part if parts is None else parts.unionByName(part)
        found: dict[str, set[int]] = {tag: set() for tag in wanted}
        for row in parts.distinct().collect():
            found[row["tag"]].add(row["bucket"])
        return found


class Draft(StoredTables):
    """The next run: starts from the newest one and takes changes until it is published.

    Reading a table gives it with the changes so far.
    """

    def __init__(self, store: WarehouseStore, manifest: dict | None):
        super().__init__(store, manifest)
        before, self.run = self.manifest, uuid.uuid4().hex
        self.manifest = {**before, "number": before["number"] + 1, "run_id": self.run, "whole": dict(before["whole"]),
                         "tables": {name: list(parts) for name, parts in before["tables"].items()}}
        self.added: dict[str, dict] = {}

    def write(self, name: str, rows: DataFrame, purpose: str = "") -> str:
        path = f"{self.store.table_folder(name)}/{PART}={self.run}{purpose}"
        if LAYOUTS[name].bucket_key:
            # One task per bucket, so a bucket is one file.
            rows = rows.withColumn(BUCKET, bucket_of(LAYOUTS[name].bucket_key, self.buckets)).repartition(BUCKET)
            rows.write.partitionBy(BUCKET).parquet(path)
        else:
            rows.write.parquet(path)
        return path

    def append(self, name: str, rows: DataFrame, **described: int) -> DataFrame:
        """Add a part, whose rows may say by CHANGE what they do (else they are new), and return it as stored."""
        change = F.col(CHANGE) if CHANGE in rows.columns else F.lit(1)
        rows = rows.withColumns({RUN: F.lit(self.manifest["number"]).cast("long"), CHANGE: change.cast("int")})
        part = {"path": self.write(name, rows), **described}
        self.manifest["tables"].setdefault(name, []).append(part)
        self.added[name] = part
        return self.rows(name, [part]).drop(RUN, CHANGE)

    def stage(self, rows: DataFrame) -> DataFrame:
        """Write rows that several steps of this run read, so that no later plan repeats what made them."""
        path, schema = f"{self.store.root}/staging/{self.run}/{uuid.uuid4().hex}", rows.schema
        rows.write.parquet(path)
        return self.spark.read.schema(schema).parquet(path)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Store a small table whole."""
        path = f"{self.store.table_folder(name)}/{self.run}"
        rows.write.parquet(path)
        self.manifest["whole"][name] = path
        self.manifest["counts"] = self.manifest["counts"] | {name: self.spark.read.parquet(path).count()}

    def count_changes(self) -> None:
        """Note the rows of every new part, and carry on the tables' row counts; one job."""
        sizes = None
        for name, part in self.added.items():
            own = self.spark.read.schema(f"{CHANGE} int").parquet(part["path"]).agg(F.count("*").alias("rows"), F.sum(CHANGE).alias("grown"))
            own = own.withColumn("name", F.lit(name))
            sizes = own if sizes is None else sizes.unionByName(own)
        self.manifest["counts"] = dict(self.manifest["counts"])
        for row in sizes.collect() if sizes is not None else []:
            self.added[row["name"]]["rows"] = row["rows"]
            self.manifest["counts"][row["name"]] = self.manifest["counts"].get(row["name"], 0) + (row["grown"] or 0)
            if not row["rows"]:
                self.manifest["tables"][row["name"]].pop()
        # What this run itself wrote, which stays readable when parts are merged.
        self.manifest["added"] = {name: part["path"] for name, part in self.added.items() if part["rows"]}

    def merge_parts(self) -> None:
        for name, parts in self.manifest["tables"].items():
            if len(parts) <= MAX_PARTS:
                continue
            at = first_to_merge([part["rows"] for part in parts])
            merged = self.rows(name, parts[at:])
            if at == 0:
                merged = merged.where(F.col(CHANGE) >= 0)
            path = self.write(name, merged, "-merged")
            part = {"path": path, "rows": self.spark.read.parquet(path).count()}
            if "low" in parts[-1]:
                part |= {"low": min(p["low"] for p in parts[at:]), "high": max(p["high"] for p in parts[at:])}
            parts[at:] = [part]

    def publish(self, release: bool = True, **facts) -> dict:
        """End the run: later runs build on it, and readers see it if it is released."""
        self.count_changes()
        self.merge_parts()
        self.manifest |= facts
        self.store.put(f"manifests/{self.manifest['number']:012d}.json", json.dumps(self.manifest, sort_keys=True))
        if release:
            self.store.release(self.manifest)
        return self.manifest


class WarehouseStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._fs = self._path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")

    def table_folder(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def put(self, name: str, text: str) -> None:
        """Write a small file at once: it has its name only when it is complete. An existing one is an error."""
        part = self._path(f"unfinished/{uuid.uuid4().hex}")
        out = self._fs.create(part, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        target = self._path(name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(part, target):
            raise RuntimeError(f"{self.root}/{name} was written by another run")

    def numbers(self, folder: str) -> list[int]:
        path = self._path(folder)
        found = self._fs.listStatus(path) if self._fs.exists(path) else []
        return sorted(int(status.getPath().getName().split(".")[0]) for status in found)

    def manifest(self, number: int) -> dict:
        lines = self.spark.read.text(f"{self.root}/manifests/{number:012d}.json").collect()
        return json.loads(lines[0]["value"])

    def newest(self) -> dict | None:
        """The newest run, released or not, which the next one builds on."""
        numbers = self.numbers("manifests")
        return self.manifest(numbers[-1]) if numbers else None

    def current(self) -> dict | None:
        """The newest released run, which readers see; None for an empty store."""
        numbers = self.numbers("released")
        return self.manifest(numbers[-1]) if numbers else None

    def release(self, manifest: dict) -> None:
        """Let readers see a run; nothing happens if they do already."""
        if manifest["number"] not in self.numbers("released"):
            self.put(f"released/{manifest['number']:012d}", "")

    def tables(self, manifest: dict | None = None) -> StoredTables:
        """All tables of one run, by default the newest released one."""
        return StoredTables(self, manifest or self.current())

    def draft(self, empty: bool = False) -> Draft:
        """The next run, on top of the newest one, or without any of its tables."""
        newest = self.newest()
        draft = Draft(self, None if empty else newest)
        draft.manifest["number"] = (newest or {"number": 0})["number"] + 1
        return draft

    def judge(self, manifest: dict, failed_checks: list[str]) -> None:
        """Keep the names of the checks that a run failed."""
        self.put(f"verdicts/{manifest['number']:012d}.json", json.dumps({"number": manifest["number"], "failed_checks": failed_checks}))

    def verdicts(self) -> DataFrame:
        """(number, failed_checks) of every judged run."""
        schema = "number int, failed_checks array<string>"
        return self.spark.read.schema(schema).json(f"{self.root}/verdicts") if self.numbers("verdicts") else self.spark.createDataFrame([], schema)

    def read(self, name: str) -> DataFrame:
        """One table as readers see it now."""
        return self.tables().read(name)

    def changes(self, name: str, after: int = 0) -> DataFrame:
        """Rows of a table that the runs after the given one added or changed, with all columns, run_no and change (insert or update).

        Written in the order of run_no, they turn the table of that run into the one that readers see now.
        A load that replaces all tables gives all their rows as inserts.
        """
        last = self.numbers("released")[-1:]
        files = [f"{self.root}/manifests/{n:012d}.json" for n in self.numbers("manifests") if last and after < n <= last[0]]
        added = self.spark.read.schema("added map<string, string>").json(files).select(F.col("added")[name]).collect() if files else []
        parts = [{"path": row[0]} for row in added if row[0]]
        found = self.tables().files(name, parts, None).where(F.col(CHANGE) >= 0).withColumnRenamed(RUN, "run_no")
        return found.withColumn("change", F.when(F.col(CHANGE) == 1, "insert").otherwise("update")).drop(CHANGE)

    def history(self) -> DataFrame:
        """One row per run, from the manifests: number, batch_id, records, last_seq and counts (rows of each table)."""
        if not self.numbers("manifests"):
            return self.spark.createDataFrame([], HISTORY)
        return self.spark.read.schema(HISTORY).json(f"{self.root}/manifests")


HISTORY = "number int, batch_id long, records long, last_seq long, counts map<string, bigint>"
