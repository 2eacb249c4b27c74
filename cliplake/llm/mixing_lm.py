"""Language-model scores by logistic context mixing.

A text is predicted bit by bit. Predictors for contexts of zero to four bytes
each hold, in hashed slots, how often a bit was 0 or 1 in the training texts.
Their predictions are mixed by weights that a gate selects from the bits of the
current byte; the weights are learnt online, and a last table corrects the
mixed prediction by what was seen after similar ones.

Statistics cover all training texts. Since a byte's probability depends on it
and the four bytes before it, texts are counted as five-byte strings first, and
everything after works on distinct strings. A unigram word score with
add-one smoothing serves as the baseline.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliplake.llm import tokens as T
from cliplake.sources import fs

ORDERS = 5  # contexts of 0 to 4 bytes
SLOT_BITS = (18, 21)  # slots of a predictor grow with the training texts between these powers of two
FREQUENT_WORDS = 1 << 20
SLICE = 2 << 20
LEVELS = 24
_ODD = 0x9E3779B97F4A7C15


def _layout(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Five-byte strings ending at each byte of each text and at a closing zero
    byte (zero bytes stand before a text), and each text's first one."""
    data, offsets = T.string_buffers(column)
    rows = len(offsets) - 1
    padded = np.zeros(len(data) + ORDERS * rows, np.int64)
    padded[np.arange(len(data)) + ORDERS * np.repeat(np.arange(rows), np.diff(offsets)) + ORDERS - 1] = data
    grams = padded.copy()
    for back in range(1, ORDERS):
        grams[back:] |= padded[:-back] << (8 * back)
    places = np.ones(len(padded), bool)
    places[(offsets[:-1] + ORDERS * np.arange(rows))[:, None] + np.arange(ORDERS - 1)] = False
    return grams[places], offsets + np.arange(rows + 1)


def _sizes(slot_bits: int) -> list[int]:
    """Powers of two: the slots of each order's predictor. Short contexts are few."""
    return [min(8 + 8 * order, slot_bits) for order in range(ORDERS)]


def _slots(grams: np.ndarray, bit: int, slot_bits: int) -> list[np.ndarray]:
    """The slot of each order's predictor, in one table of all, for one bit (7:
    the highest) of the last byte."""
    first = 0
    seen = ((grams & 0xFF) >> (bit + 1) | 1 << (7 - bit)).astype(T.U64)
    out = []
    for order, size in enumerate(_sizes(slot_bits)):
        before = (grams >> 8 & (1 << (8 * order)) - 1).astype(T.U64)
        key = (before << T.U64(8) | seen) * T.U64(_ODD)
        out.append(((key ^ key >> T.U64(31)) * T.U64(_ODD) >> T.U64(64 - size)).astype(np.int64) + first)
        first += 1 << size
    return out


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -20, 20)))


@dataclass
class Mixer:
    """``ones`` and ``totals``: seen bits by slot; ``weights`` by gate
    and order; ``refined``: (ones, totals) by gate and level of the mixed prediction."""

    ones: np.ndarray
    totals: np.ndarray
    slot_bits: int
    weights: np.ndarray
    refined: np.ndarray | None = None

    def inputs(self, grams: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
        """Gate and predictors' inputs; a predictor that has seen little says little."""
        gate = (grams & 0xFF) >> (bit + 1) | 1 << (7 - bit)
        columns = []
        for slot in _slots(grams, bit, self.slot_bits):
            ones, n = self.ones[slot], self.totals[slot]
            columns.append(np.log((ones + 0.02) / (np.maximum(n - ones, 0) + 0.02)) * (n / (n + 0.5)))
        return gate, np.stack(columns, 1)

    @staticmethod
    def level(x: np.ndarray) -> np.ndarray:
        return np.clip((x + 12) * (LEVELS / 24), 0, LEVELS - 1).astype(np.int64)

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of each string's last byte after those before it."""
        total = np.zeros(len(grams))
        for bit, is_one in _bits(grams):
            gate, x = self.inputs(grams, bit)
            mixed = (self.weights[gate] * x).sum(1)
            p = _squash(mixed)
            if self.refined is not None:
                ones, n = self.refined[:, gate, self.level(mixed)]
                trust = 0.5 * n / (n + 50)
                p = p * (1 - trust) + trust * (ones + 0.5) / (n + 1)
            p = np.clip(p, 1e-6, 1 - 1e-6)
            total += np.log10(np.where(is_one, p, 1 - p))
        return total


def held_out(doc_id: Column, folds: int = 7, fold: int = 2) -> Column:
    """Whether a document is kept from training, by its id's checksum; without an id it is not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def _counted(values: np.ndarray, names: tuple[str, str]) -> pa.RecordBatch:
    keys, counts = np.unique(values, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(counts)], list(names))


def _count_texts(docs: DataFrame, what: str) -> DataFrame:
    """Occurrences of each word (``what="words"``) or five-byte string in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in T.slices(batch, "text", SLICE):
                column = rows.column("text")
                values = T.words(column, T.WHITE_SPACE).hashes.view(np.int64) if what == "words" else _layout(column)[0]
                yield _counted(values, ("key", "n"))

    return docs.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _bits(grams: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The last byte's bits, highest first, with their values."""
    for bit in range(7, -1, -1):
        yield bit, (grams >> bit & 1).astype(float)


def _gram_task(work):
    """A task that hands all its (string, count) rows to ``work`` in blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = ((b.column(0).to_numpy(), b.column(1).to_numpy().astype(float)) for b in batches)
        keys, ones, totals = work(blocks)
        for at in range(0, len(keys), 100_000):
            part = slice(at, at + 100_000)
            yield pa.RecordBatch.from_arrays([pa.array(keys[part]), pa.array(ones[part]), pa.array(totals[part])], ["key", "a", "b"])

    return run


def _summed(grams: DataFrame, work, size: int) -> np.ndarray:
    """Sums of a fixed-size table of pairs that tasks make from their strings."""
    table = np.zeros((2, size))
    rows = grams.mapInArrow(_gram_task(work), "key long, a double, b double").groupBy("key").agg(F.sum("a"), F.sum("b"))
    got = rows.toArrow()
    table[:, got.column(0).to_numpy()] = got.column(1).to_numpy(), got.column(2).to_numpy()
    return table


def train_mixer(grams: DataFrame, rate: float = 0.02) -> Mixer:
    """Learn a mixer from ``grams``, the counted five-byte strings of the training texts.

    The predictors get as many slots as there are distinct strings, so contexts
    don't come to share slots as the texts grow. What reaches the driver is
    bounded: at most ``2**SLOT_BITS[1]`` slots for each order, 256 weight sets, and
    256 gates by ``LEVELS``.
    """
    spark = grams.sparkSession
    slot_bits = int(np.clip(grams.count().bit_length(), *SLOT_BITS))
    slots = sum(1 << size for size in _sizes(slot_bits))

    def count(blocks):
        table = np.zeros((2, slots))
        for g, n in blocks:
            for bit, is_one in _bits(g):
                for slot in _slots(g, bit, slot_bits):
                    np.add.at(table[0], slot, is_one * n)
                    np.add.at(table[1], slot, n)
        used = np.flatnonzero(table[1])
        return used, *table[:, used]

    ones, totals = _summed(grams, count, slots).astype(np.float32)
    start = Mixer(ones, totals, slot_bits, np.full((256, ORDERS), 0.3))
    shared = spark.sparkContext.broadcast(start)

    def learn(blocks):
        mixer, weight = shared.value, np.full((256, ORDERS), 0.3)
        seen = np.zeros(256)
        for g, n in blocks:
            order = np.argsort(T.mix(g.astype(T.U64)))
            for part in np.array_split(order, max(1, len(order) // 2000)):
                count = np.sqrt(n[part])
                for bit, is_one in _bits(g[part]):
                    gate, x = mixer.inputs(g[part], bit)
                    error = (is_one - _squash((weight[gate] * x).sum(1))) * count
                    total = np.maximum(np.bincount(gate, count, 256), 1e-9)
                    for k in range(ORDERS):
                        weight[:, k] += rate * np.bincount(gate, error * x[:, k], 256) / total
                    seen += np.bincount(gate, count, 256)
        keys = np.arange(256 * ORDERS)
        return keys, (weight * seen[:, None]).ravel(), np.repeat(seen, ORDERS)

    total, seen = _summed(grams, learn, 256 * ORDERS)
    weights = np.where(seen > 0, total / np.maximum(seen, 1e-9), 0.3).reshape(256, ORDERS)
    mixed = spark.sparkContext.broadcast(Mixer(ones, totals, slot_bits, weights))

    def refine(blocks):
        mixer, table = mixed.value, np.zeros((2, 256 * LEVELS))
        for g, n in blocks:
            for bit, is_one in _bits(g):
                gate, x = mixer.inputs(g, bit)
                place = gate * LEVELS + mixer.level((mixer.weights[gate] * x).sum(1))
                table += np.stack([np.bincount(place, is_one * n, 256 * LEVELS), np.bincount(place, n, 256 * LEVELS)])
        return np.arange(256 * LEVELS), *table

    refined = _summed(grams, refine, 256 * LEVELS).reshape(2, 256, LEVELS)
    return Mixer(ones, totals, slot_bits, weights, refined)


class _Scorer:
    """A mixer with a table of answers for five-byte strings."""

    BITS = 20

    def __init__(self, mixer: Mixer):
        self.mixer = mixer
        self.keys, self.values = np.zeros(1 << self.BITS, np.int64) - 1, np.zeros(1 << self.BITS)

    def _place(self, grams: np.ndarray) -> np.ndarray:
        return grams.astype(T.U64) * T.U64(_ODD) >> T.U64(64 - self.BITS)

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        place = self._place(grams)
        out = self.values[place]
        missing = np.flatnonzero(self.keys[place] != grams)
        if len(missing):
            new, inverse = np.unique(grams[missing], return_inverse=True)
            scores = self.mixer.log10(new)
            out[missing] = scores[inverse]
            at = self._place(new)
            self.keys[at], self.values[at] = new, scores
            lost = self.keys[at] != new  # two strings for one place: the value must be the key's own
            self.values[at[~lost]] = scores[~lost]
        return out


_scorers: dict[int, _Scorer] = {}


def _scorer(shared, key: int) -> _Scorer:
    if key not in _scorers:
        _scorers.clear()
        _scorers[key] = _Scorer(shared.value)
    return _scorers[key]


def _frequent(words: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """(smallest count, word hashes, counts) of the most frequent words, at most ``FREQUENT_WORDS``."""
    sizes = words.groupBy(F.floor(F.log2("n")).alias("size")).count().collect()
    least, kept = 62, 0
    for size, n in sorted(map(tuple, sizes), reverse=True):
        if kept + n > FREQUENT_WORDS:
            break
        least, kept = size, kept + n
    table = words.where(F.col("n") >= 1 << least).toArrow()
    keys, counts = table.column("key").to_numpy(), table.column("n").to_numpy()
    order = np.argsort(keys)
    return 1 << least, keys[order], counts[order]


def score_texts(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` with ``held_out``, token counts, ``base_score``, ``score`` and
    ``bits_per_byte`` of every whole text.

    ``score`` is the mixer's log10 probability of the text and its end. Texts
    that are not held out train both models. NULL and empty texts have an end
    alone (and NULL ``bits_per_byte``); repeated rows are counted and scored each.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"), held_out(F.col(doc_id)).alias("held_out"))
    training = docs.where("NOT held_out")
    root = fs.run_folder(spark, "mixing-lm")
    _count_texts(training, "words").write.parquet(f"{root}/words")
    _count_texts(training, "strings").write.parquet(f"{root}/strings")
    words = spark.read.parquet(f"{root}/words")
    n_words, n_distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    ends = training.count()
    total, distinct = n_words + ends, n_distinct + (ends > 0)
    least, frequent, counts = _frequent(words)
    shared = spark.sparkContext.broadcast(train_mixer(spark.read.parquet(f"{root}/strings")))
    common = spark.sparkContext.broadcast((frequent, counts))
    key = hash(root)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorer(shared, key)
        known, n_known = common.value
        for batch in batches:
            for rows in T.slices(batch, "text", SLICE):
                column = rows.column("text")
                grams, first = _layout(column)
                scores = np.diff(np.concatenate([[0.0], np.cumsum(scorer(grams))])[first])
                w = T.words(column, T.WHITE_SPACE)
                h = w.hashes.view(np.int64)
                place = np.minimum(np.searchsorted(known, h), max(len(known) - 1, 0))
                found = known[place] == h if len(known) else np.zeros(len(h), bool)
                logs = np.zeros(len(h))
                logs[found] = np.log10(n_known[place[found]] + 1)
                part = np.diff(np.concatenate([[0.0], np.cumsum(logs)])[w.first])
                seen = np.diff(np.concatenate([[0], np.cumsum(found)])[w.first])
                missing = np.concatenate([[0], np.cumsum(~found)])[w.first]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        rows.column("held_out"),
                        pa.array(w.counts, pa.int64()),
                        pa.array(seen, pa.int64()),
                        pa.array(part),
                        pa.array(scores),
                        pa.array(np.diff(first) - 1, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(missing, pa.int32()), pa.array(h[~found])),
                    ],
                    ["doc_id", "held_out", "n_words", "seen", "part", "score", "n_bytes", "rare"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, n_words long, seen long, part double, score double, n_bytes long, rare array<long>"
    # Row numbers are written with the rows, so a repeated task can't change them.
    docs.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{root}/scored")
    scored = spark.read.parquet(f"{root}/scored")
    rare = (
        scored.select("row", F.explode("rare").alias("key"))
        .join(words.where(F.col("n") < least), "key")
        .groupBy("row")
        .agg(F.count(F.lit(1)).alias("rare_seen"), F.sum(F.log10(F.col("n") + 1)).alias("rare_part"))
    )
    n_tokens = F.col("n_words") + 1
    zero = F.lit(0)
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (F.col("seen") + F.coalesce("rare_seen", zero) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (
            F.col("part") + F.coalesce("rare_part", zero) + F.log10(F.lit(ends + 1.0)) - n_tokens * F.log10(F.lit(total + distinct + 1.0))
        ).alias("base_score"),
        "score",
        (-F.col("score") / F.log10(F.lit(2.0)) / F.nullif("n_bytes", zero)).alias("bits_per_byte"),
    )


def document_scores(spark, folder: str) -> DataFrame:
    """How likely is each document's text? Mixer and unigram scores."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
