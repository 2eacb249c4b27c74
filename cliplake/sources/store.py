"""The history store: the engine's tables as Parquet under one root folder.

    <root>/clips     history rows, written in id order
    <root>/blobs     image bytes, one row per blob_hash
    <root>/postings  inverted index, files sorted by term
    <root>/stats     n_docs, n_tokens, max_id, indexed_id; one row per update, the highest version counts
    <root>/terms     distinct index terms with their document counts, in parts that add up
    <root>/grams     fields by the three-character strings they hold, files sorted by string (optional)
    <root>/gram_counts  rows per such string
    <root>/pairs     postings of neighbouring words, for phrases with frequent words (optional)
    <root>/pair_words  the words that count as frequent there
    <root>/rejects   quarantined offers with no usable format
    <root>/old_ids   after a merge, the ids that rows had in the older history
    <root>/bad_lines lines of an import that are no history rows

A store may also name read-only ``seed`` tables (for example an existing
history file) that are read together with its own folders. Appends add files;
a purge or wipe writes a new store under another root, so no job ever
overwrites a table it is reading.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cliplake import schema as S
from cliplake.sources import fs, tables

_SCHEMAS: dict[str, T.StructType] = {
    "clips": S.CLIPS,
    "blobs": S.BLOBS,
    "postings": S.POSTINGS,
    "grams": S.GRAMS,
    "gram_counts": S.GRAM_COUNTS,
    "pairs": S.POSTINGS,
    "pair_words": T.StructType([T.StructField("term", T.StringType())]),
    "stats": T.StructType([*S.STATS.fields, T.StructField("version", T.LongType())]),
    "rejects": S.REJECTS,
    "old_ids": T.StructType([T.StructField("id", T.LongType()), T.StructField("old_ids", T.ArrayType(T.LongType()))]),
    "bad_lines": T.StructType([T.StructField("line", T.StringType())]),
}


# Columns that rows are looked up by. Each file keeps a Bloom filter of them, sized
# from its number of rows, so a lookup of a few values skips files without any.
_LOOKED_UP = {"clips": ("id", "hash"), "blobs": ("blob_hash",)}
_FALSE_HITS = "0.0001"
# Up to so many values are looked up that way; among more, every file has a false hit.
FEW_VALUES = 2_000


def _with_filters(writer: DataFrameWriter, table: str) -> DataFrameWriter:
    for column in _LOOKED_UP.get(table, ()):
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
        writer = writer.option(f"parquet.bloom.filter.fpp#{column}", _FALSE_HITS)
    return writer.option("parquet.bloom.filter.adaptive.enabled", "true")


@dataclass
class HistoryStore:
    spark: SparkSession
    root: str
    seed: dict[str, list[str]] = field(default_factory=dict)
    made: set[str] = field(default_factory=set)

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def paths(self, table: str) -> list[str]:
        return list(self.seed.get(table, [])) + [self.path(table)]

    def present(self, table: str) -> list[str]:
        """The paths of a table that hold data."""
        return [p for p in self.paths(table) if fs.has_parquet(self.spark, p)]

    def files(self, table: str) -> list[int]:
        """The sizes of a table's data files."""
        found = [f for p in self.paths(table) for f in fs.signature(self.spark, p)]
        return [size for name, size, _ in found if name.endswith(".parquet")]

    def read(self, table: str) -> DataFrame:
        return tables.read(self.spark, self.paths(table), _SCHEMAS[table])

    def clips(self) -> DataFrame:
        """The history in history_scan form."""
        return tables.clean_history(self.read("clips"))

    def clips_with(self, column: str, values: list) -> DataFrame:
        """The history rows whose ``column`` is one of a few ``values``."""
        return tables.history_with(self.spark, self.paths("clips"), column, values)

    def blobs(self) -> DataFrame:
        return self.read("blobs")

    def postings(self) -> DataFrame:
        return self.read("postings")

    def rejects(self) -> DataFrame:
        return self.read("rejects")

    def _latest_stats(self) -> Row | None:
        return self.read("stats").orderBy(F.col("version").desc_nulls_last()).first()

    def stats(self) -> dict[str, int] | None:
        row = self._latest_stats()
        return None if row is None else {k: int(row[k] or 0) for k in S.STATS.fieldNames()}

    def put_terms(self, counts: DataFrame, whole: bool) -> None:
        """Write term counts that hold from the next statistics on: ``whole`` ones
        replace all earlier counts, others are added to them. Until then, a
        repeated run writes the same place again."""
        latest = self._latest_stats()
        version = 1 + (0 if latest is None else int(latest["version"] or 0))
        self._mark("terms")
        path = f"{self.path('terms')}/{version:09d}-{'whole' if whole else 'more'}"
        counts.select(*S.TERMS.fieldNames()).sortWithinPartitions("term").write.mode("overwrite").parquet(path)

    def terms(self) -> DataFrame | None:
        """The index terms with their document counts, or None if the store has
        no dictionary."""
        latest = self._latest_stats()
        names = sorted(n for n in fs.children(self.spark, self.path("terms")) if latest and int(n[:9]) <= latest["version"])
        start = max((i for i, n in enumerate(names) if n.endswith("-whole")), default=None)
        if start is None:
            return None
        parts = tables.read(self.spark, [f"{self.path('terms')}/{n}" for n in names[start:]], S.TERMS)
        sums = [F.sum(c).alias(c) for c in S.TERMS.fieldNames()[1:]]
        return parts.groupBy("term").agg(*sums).where("docs > 0")

    def append(self, table: str, df: DataFrame) -> None:
        self._mark(table)
        _with_filters(df.select(*_SCHEMAS[table].fieldNames()).write, table).mode("append").parquet(self.path(table))

    def write_new(self, table: str, df: DataFrame) -> None:
        """Write a table of a fresh store (fails if it already has data)."""
        self._mark(table)
        _with_filters(df.select(*_SCHEMAS[table].fieldNames()).write, table).mode("errorifexists").parquet(self.path(table))

    def write_empty(self, table: str) -> None:
        self.write_new(table, self.spark.createDataFrame([], _SCHEMAS[table]))

    def put_stats(self, n_docs: int, n_tokens: int, max_id: int, indexed_id: int) -> None:
        """Add new statistics. Earlier rows stay, so a write that is cut off
        leaves the last ones valid and no issued id is forgotten."""
        latest = self._latest_stats()
        version = 1 if latest is None else int(latest["version"] or 0) + 1
        row = [(int(n_docs), int(n_tokens), int(max_id), int(indexed_id), version)]
        self.append("stats", self.spark.createDataFrame(row, _SCHEMAS["stats"]).coalesce(1))

    def scratch(self, name: str) -> str:
        """A folder for this run's intermediate tables."""
        p = fs.run_folder(self.spark, f"{self.root.rsplit('/', 1)[-1]}-{name}")
        self.made.add(p)
        return p

    def drop_own(self, path: str) -> None:
        """Delete a folder this run created."""
        fs.remove_own(self.spark, path, self.made)
        self.made.discard(path)

    def _mark(self, table: str) -> None:
        p = self.path(table)
        if not fs.exists(self.spark, p):
            self.made.add(p)


def new_store(spark: SparkSession, name: str, seed: dict[str, list[str]] | None = None) -> HistoryStore:
    """A store in a new folder under the work root (spark.checkpoint.dir)."""
    fs.ensure_checkpoint_dir(spark)
    root = fs.run_folder(spark, name)
    st = HistoryStore(spark, root, dict(seed or {}))
    st.made.add(root)
    return st


def seeded_from(spark: SparkSession, folder: str, name: str) -> HistoryStore:
    """A new store whose history and blob store start as the read-only
    ``clips.parquet`` and ``blobs.parquet`` of ``folder``."""
    seed = {
        "clips": [tables.in_folder(folder, "clips")],
        "blobs": [tables.in_folder(folder, "blobs")],
    }
    return new_store(spark, name, seed)
