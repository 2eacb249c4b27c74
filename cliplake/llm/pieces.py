"""SentencePiece encoding that keeps source offsets, and decoding.

Text is normalised by the model's compiled character map, always taking the
longest matching prefix and recording which source bytes each normalised byte
came from. Word pieces never continue across a space, so the normalised text is
cut before spaces and every distinct part is encoded once per task. Each
piece is then projected back to the bytes of the original text it stands for.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliplake.llm import tokens as T

SPACE = "▁"
CACHED_CHARACTERS = 1 << 20  # of all parts together, some 50 MB


class CharacterMap:
    """A model's compiled character map: a double-array trie over source bytes,
    whose values are places in a table of NUL-ended replacements."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = struct.unpack_from(f"<{size // 4}I", compiled, 4) if size else ()
        self.replacements = compiled[4 + size :]

    def longest(self, source: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest prefix of ``source[at:]`` in the map."""
        found, node = None, self._offset(self.units[0])
        for end in range(at, len(source)):
            node ^= source[end]
            unit = self.units[node]
            if unit & 0x800000FF != source[end]:
                break
            node ^= self._offset(unit)
            if unit >> 8 & 1:
                value = self.units[node] & 0x7FFFFFFF
                found = end + 1 - at, self.replacements[value : self.replacements.index(b"\0", value)]
        return found

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def normalise(self, text: str) -> tuple[str, list[int] | None]:
        """The mapped text, and for each of its bytes (and its end) the source
        byte it starts from; None where the text stays as it is."""
        if not self.units:
            return text, None
        source, out, origin, at = text.encode(), bytearray(), [], 0
        while at < len(source):
            lead = source[at]
            length, new = self.longest(source, at) or (1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0), None)
            new = source[at : at + length] if new is None else new
            out += new
            origin += [at] * len(new)
            at += length
        return out.decode(), [*origin, len(source)]


class Encoder:
    """One SentencePiece model, with a cache of encoded parts."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2 as proto

        parsed = proto.ModelProto.FromString(model)
        spec = parsed.normalizer_spec
        self.map = CharacterMap(spec.precompiled_charsmap)
        if spec.remove_extra_whitespaces or not (spec.add_dummy_prefix and spec.escape_whitespaces):
            raise ValueError("only models that keep all spaces and add one in front are supported")
        if any(SPACE in p.piece.lstrip(SPACE) for p in parsed.pieces):
            raise ValueError("pieces of the model continue across a space")
        # The map has been applied when a part is encoded, so the library must not apply it again.
        spec.precompiled_charsmap = b""
        self.library = sentencepiece.SentencePieceProcessor(model_proto=parsed.SerializeToString())
        self.end = self.library.eos_id()
        self.widths = [
            1 if p.type == proto.ModelProto.SentencePiece.BYTE else len(p.piece.replace(SPACE, " ").encode())
            for p in parsed.pieces
        ]
        self.widths = np.array(self.widths, np.int64)
        self.unknown = self.library.unk_id()
        self._forget()

    def _forget(self) -> None:
        """Known parts: ``codes[part]`` is a part's place in ``starts``, where its ids begin."""
        self.codes: dict[str, int] = {}
        self.characters = 0
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.int32)
        self.sizes = np.zeros(0, np.int64)  # source bytes of each id

    def _learn(self, parts: list[str]) -> None:
        """Encode new parts. A part stands for itself with one space in front."""
        lists = self.library.encode([part or SPACE for part in parts], num_threads=1)
        for k, part in enumerate(parts):
            if not part:  # the library would put a second space in front
                lists[k] = [self.library.piece_to_id(SPACE)]
        counts = np.fromiter(map(len, lists), np.int64, len(lists))
        ids = np.fromiter(chain.from_iterable(lists), np.int32, counts.sum())
        sizes = self.widths[ids]
        ends = np.cumsum(counts)
        for at in np.flatnonzero(ids == self.unknown):  # covers what the part's other pieces leave
            part = int(np.searchsorted(ends, at, "right"))
            own = slice(ends[part] - counts[part], ends[part])
            sizes[at] += 1 + len(parts[part].encode()) - sizes[own].sum()
        self.characters += sum(map(len, parts))
        self.codes.update(zip(parts, range(len(self.codes), len(self.codes) + len(parts))))
        self.starts = np.concatenate([self.starts, self.starts[-1] + ends])
        self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(offsets, ids, ends) of all texts: text ``i`` has ``ids[offsets[i]:
        offsets[i + 1]]``, the end id last. ``ends`` says where in the text's
        UTF-8 bytes each piece ends; it begins where the one before it ends."""
        normal = [self.map.normalise(text) for text in texts]
        cut = [_parts(text) for text, _ in normal]
        parts = list(chain.from_iterable(cut))
        if self.characters > CACHED_CHARACTERS:
            self._forget()
        if new := list(set(parts).difference(self.codes)):
            self._learn(new)
        codes = np.fromiter(map(self.codes.__getitem__, parts), np.int64, len(parts))
        counts = self.starts[codes + 1] - self.starts[codes]
        before = np.concatenate([[0], np.cumsum(counts)])
        places = np.repeat(self.starts[codes] - before[:-1], counts) + np.arange(before[-1])
        first = before[np.concatenate([[0], np.cumsum([len(c) for c in cut], dtype=np.int64)])]
        offsets = first + np.arange(len(first))
        slots = np.arange(before[-1]) + np.repeat(np.arange(len(texts)), np.diff(first))
        ids = np.full(offsets[-1], self.end, np.int32)
        ids[slots] = self.ids[places]
        sizes = np.concatenate([[0], np.cumsum(self.sizes[places])])
        ends = np.zeros(offsets[-1], np.int32)
        ends[slots] = sizes[1:] - np.repeat(sizes[first[:-1]], np.diff(first)) - 1  # the first space has no source
        last = offsets[1:] - 1
        ends[last] = np.where(np.diff(first) > 0, ends[last - 1], 0)
        for k, (text, origin) in enumerate(normal):
            own = slice(offsets[k], offsets[k + 1])
            if SPACE in text:  # taken for a space, but three bytes long
                ends[own] = _byte_places(text)[ends[own]]
            if origin is not None:
                ends[own] = np.asarray(origin, np.int32)[ends[own]]
        return offsets, ids, ends


def _byte_places(text: str) -> np.ndarray:
    """Where each byte of ``text`` with spaces for U+2581 begins in ``text`` itself."""
    widths = [3 if c == SPACE else 1 for c in text for _ in range(1 if c == SPACE else len(c.encode()))]
    return np.concatenate([[0], np.cumsum(widths)])


def _parts(text: str) -> list[str]:
    """The text cut at single spaces; further spaces stay in front of the next part."""
    if not text:
        return []
    words = text.replace(SPACE, " ").split(" ")
    if all(words):
        return words
    out, spaces = [], 0
    for word in words:
        if word:
            out.append(" " * spaces + word)
            spaces = 0
        else:
            spaces += 1
    return out + [" " * (spaces - 1)] if spaces else out


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> Encoder:
    return Encoder(model)


def encode_pieces(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` and ``ends``: the pieces of each whole text and the
    source byte where each ends.

    ``model_path`` is read on the driver and sent to the tasks. A NULL or empty
    text has the end id alone; repeated rows are all encoded. Input columns
    named ``ids``, ``ends`` or ``decoded`` are replaced.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.drop("ids", "ends", "decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in batches:
            for rows in T.slices(batch, text, 1 << 20):
                offsets, *values = encoder.encode([t or "" for t in rows.column(text).to_pylist()])
                added = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(v)) for v in values]
                yield pa.RecordBatch.from_arrays([*rows.columns, *added], [*rows.schema.names, "ids", "ends"])

    return docs.mapInArrow(run, _with(docs, "ids array<int>, ends array<int>"))


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ``ids`` stand for."""
    with open(model_path, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _encoder(model.value).library
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200)
                texts = library.decode([ids or [] for ids in rows.column("ids").to_pylist()], num_threads=1)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(texts, pa.string())], [*rows.schema.names, "decoded"]
                )

    return encoded.mapInArrow(run, _with(encoded, "decoded string"))


def _with(df: DataFrame, added: str):
    from pyspark.sql.types import StructType

    return StructType([*df.schema.fields, *StructType.fromDDL(added).fields])


def default_model() -> str:
    """The model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark, folder: str, model_path: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text, for every document."""
    model_path = model_path or default_model()
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    decoded = decode_pieces(encode_pieces(docs, model_path).drop("text", "ends"), model_path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
