"""Clean a document corpus for language-model training.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents that the
next one works on; ``run`` writes every stage as Parquet in the shared folder
that ``spark.checkpoint.dir`` names, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cliplake.llm import decontaminate, line_quality, near_dedup, pieces, repeats
from cliplake.sources import fs

BATCH = "4m"


def _packed(docs: DataFrame) -> DataFrame:
    """Id and text of ``docs``, and all else as one column that no operator's results can clash with."""
    return docs.select("doc_id", "text", F.struct([c for c in docs.columns if c != "text"]).alias("others"))


def _with_text(packed: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The documents with a new text and its length; those left without text go."""
    rows = packed.select("others", text.alias("text")).where("text <> ''").select("others.*", "text")
    return rows.withColumn("n_chars", F.length("text").cast("long")).select(columns)


def _small_batches(spark: SparkSession) -> None:
    """Send texts to Python workers in batches of a few megabytes. By default
    10,000 texts travel at once, which takes much of a small executor's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH)


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove failed lines, and documents that are mostly such lines or repeat themselves."""
    judged = line_quality.judge_lines(_packed(docs)).where("kept")
    return _with_text(judged, F.col("clean_text"), docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, which share 80 % of their five-word runs or more."""
    _small_batches(spark)
    copies = near_dedup.link_near_copies(docs, percent=80).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that also stand in an earlier document, or earlier in the same one.

    Where a removed stretch begins or ends within a character, the rest of the
    character goes too.
    """
    _small_batches(spark)
    cut = repeats.remove_repeats(_packed(docs))
    whole = F.replace(F.make_valid_utf8(F.col("kept_bytes").cast("string")), F.lit("\ufffd"), F.lit(""))
    left = F.when(F.size("removed") > 0, F.trim(whole)).otherwise(F.col("text"))
    return _with_text(cut, left, docs.columns)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    _small_batches(spark)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    clean = decontaminate.remove_leaks(decontaminate.find_leaks(_packed(docs), benchmark))
    return _with_text(clean, F.col("text"), docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the byte of its text where each piece ends."""
    _small_batches(spark)
    return pieces.encode_pieces(docs, pieces.default_model())


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_copies),
    ("repeated passages", repeated_passages),
    ("benchmark decontamination", benchmark_passages),
    ("token encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scratch = fs.Scratch(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.write(stage(spark, docs, sf_dir), str(number))
    return docs
