"""Token ids as Arrow files of equal-length sequences, with random access to every document.

Documents are dealt out by ranges of their id, so the files hold them in ascending order. Each task
encodes its range, appends the end id to every document and writes one file: record batches of
fixed-size lists, where ``ids`` holds the token ids back to back, ``real`` marks ids that are not
padding at the end of the file, and ``last`` marks the last id of each document. The masks hold eight
ids a byte, lowest bit first. A mapped file gives any sequence, its masks and the ids of any document
as views, without copying or decoding.

The index returned by ``write_token_files`` names each document's file and place. A file gets a new
name at every attempt, and only files of finished tasks are in the index, so lost tasks are repeated
safely. Null texts count as empty and hold the end id alone. Rows that share an id are ordered by
their text's hash; null ids come first.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidyload.llm.shared import Remembered, slices, written
from tidyload.session import new_run_dir

#: A line of a word of letters and punctuation after it, or of anything else; an apostrophe may belong to
#: the word and counts as something else.
PARTS = re.compile(r"(?m)^(?:([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)|(.*))$")
WORD_END = "</w>"


class TextEncoder:
    """Encodes texts piece by piece, for tokenizers that drop white space and never join across it.

    The vocabulary must mark the ends of words with ``</w>``.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self.end = np.array([end_id], self.dtype).tobytes()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith(WORD_END)]] = True
        self.words = Remembered(self._encode_words)
        self.pieces = Remembered(self._encode_pieces)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Words of letters only, encoded together and cut at the word ends."""
        out: list[bytes] = []
        for at in range(0, len(words), 5000):
            ids = np.array(self.tokenizer.encode(" ".join(words[at : at + 5000]), add_special_tokens=False).ids)
            cuts = (np.flatnonzero(self.ends_word[ids]) + 1) * self.dtype.itemsize if len(ids) else ids
            data, start = ids.astype(self.dtype).tobytes(), 0
            for cut in cuts.tolist():
                out.append(data[start:cut])
                start = cut
        return out

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Pieces between spaces. A word and the punctuation after it are encoded apart."""
        parts = PARTS.findall("\n".join(pieces))
        words = "\n".join([word for word, _, _ in parts]).lower().split("\n")
        rests = [after or other for _, after, other in parts]
        known, others = self.words.learn([filter(None, words)]), list(set(rests))
        encoded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        ids = {p: np.array(e.ids, self.dtype).tobytes() for p, e in zip(others, encoded)}
        return [known.get(word, b"") + ids[rest] for word, rest in zip(words, rests)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text and the end id, as little-endian integers of ``dtype``."""
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        known = self.pieces.learn(split)
        return [b"".join(map(known.__getitem__, words)) + self.end for words in split]


@lru_cache(maxsize=1)
def text_encoder(definition: str, end_id: int) -> TextEncoder:
    """The encoder with the words it has learnt, kept for the next tasks of the same process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already keep every core busy
    return TextEncoder(definition, end_id)


class SequenceWriter:
    """Packs ids into sequences of ``length`` and writes them as fixed-size lists."""

    def __init__(self, sink: pa.NativeFile, dtype: np.dtype, length: int, rows: int = 256) -> None:
        self.dtype, self.length, self.block = dtype, length, length * rows
        marks = pa.list_(pa.uint8(), -(-length // 8))
        self.schema = pa.schema({"ids": pa.list_(pa.from_numpy_dtype(dtype), length), "real": marks, "last": marks})
        self.file = pa.ipc.new_file(sink, self.schema)
        self.waiting, self.lasts, self.total = bytearray(), [], 0

    def add(self, ids: bytes) -> int:
        """Append one document; returns its number of ids."""
        self.waiting += ids
        self.lasts.append(len(self.waiting) // self.dtype.itemsize - 1)
        while len(self.waiting) >= self.block * self.dtype.itemsize:
            self._write(self.block)
        return len(ids) // self.dtype.itemsize

    def _write(self, n: int) -> None:
        size = -(-n // self.length) * self.length
        ids, places = np.zeros(size, self.dtype), np.array(self.lasts, dtype=np.int64)
        ids[:n] = np.frombuffer(self.waiting, self.dtype, n)
        last = np.zeros(size, dtype=bool)
        last[places[places < n]] = True
        masks = [np.packbits(m.reshape(-1, self.length), axis=1, bitorder="little") for m in (np.arange(size) < n, last)]
        columns = [ids.reshape(-1, self.length), *masks]
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(c.ravel()), c.shape[1]) for c in columns]
        self.file.write_batch(pa.record_batch(lists, schema=self.schema))
        del self.waiting[: n * self.dtype.itemsize]
        self.lasts = (places[places >= n] - n).tolist()

    def close(self) -> None:
        if self.waiting:
            self._write(len(self.waiting) // self.dtype.itemsize)
        self.file.close()


class TokenFile:
    """Random access to a written file; ids come as views of the mapped file where it is local."""

    def __init__(self, path: str) -> None:
        store, name = pyarrow.fs.FileSystem.from_uri(path)
        local = isinstance(store, pyarrow.fs.LocalFileSystem)
        self.source = pa.memory_map(name) if local else store.open_input_file(name)
        self.file = pa.ipc.open_file(self.source)
        self.length, self.block = self.file.schema.field("ids").type.list_size, 0
        self.seen: tuple[int, dict[str, np.ndarray]] = (-1, {})
        if self.file.num_record_batches:
            self.block = len(self._batch(0)["ids"])

    def __len__(self) -> int:
        """The number of sequences."""
        last = self.file.num_record_batches - 1
        return 0 if last < 0 else (last * self.block + len(self._batch(last)["ids"])) // self.length

    def _batch(self, i: int) -> dict[str, np.ndarray]:
        if self.seen[0] != i:
            batch = self.file.get_batch(i)
            columns = zip(batch.schema.names, batch.columns)
            self.seen = (i, {name: c.flatten().to_numpy(zero_copy_only=True) for name, c in columns})
        return self.seen[1]

    def _sequence(self, name: str, i: int) -> np.ndarray:
        batch, row = divmod(i, self.block // self.length)
        size = self.file.schema.field(name).type.list_size
        return self._batch(batch)[name][row * size : (row + 1) * size]

    def sequence(self, i: int) -> np.ndarray:
        """The ids of sequence ``i``, as a view."""
        return self._sequence("ids", i)

    def mask(self, i: int, name: str = "real") -> np.ndarray:
        """Which ids of sequence ``i`` are ``real``, or the ``last`` of a document, as a view of eight marks a byte.

        ``np.unpackbits(mask, bitorder="little")`` spreads them out.
        """
        return self._sequence(name, i)

    def ids(self, at: int, n: int) -> np.ndarray:
        """``n`` ids from place ``at``; a view unless they span record batches."""
        parts = []
        while n > 0:
            part = self._batch(at // self.block)["ids"][at % self.block :][:n]
            parts.append(part)
            at, n = at + len(part), n - len(part)
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def write_token_files(
    docs: DataFrame, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text", length: int = 2048
) -> DataFrame:
    """Write ``docs`` as token files under the shared work folder and return their index.

    One row per document: part (ascending with doc_id), path, place of its first id in the file,
    n_tokens, and doc_id.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "tokens")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    with open(tokenizer, encoding="utf-8") as source:
        definition = spark.sparkContext.broadcast(source.read())

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = text_encoder(definition.value, end_id), TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.arrow"
        store, name = pyarrow.fs.FileSystem.from_uri(path)
        store.create_dir(os.path.dirname(name), recursive=True)
        place = 0
        with store.open_output_stream(name) as sink:
            writer = SequenceWriter(sink, encoder.dtype, length)
            for frame in frames:
                sizes: list[int] = []
                for piece in slices(frame["text"], 8 << 20):
                    sizes += [writer.add(ids) for ids in encoder.encode(frame["text"].iloc[piece].tolist())]
                places = place + np.cumsum([0, *sizes])
                place = int(places[-1])
                yield pd.DataFrame(
                    {"part": part, "path": path, "place": places[:-1], "n_tokens": sizes, "doc_id": frame["doc_id"]}
                )
            writer.close()

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    kind = docs.schema[doc_id].dataType.simpleString()
    index = rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
    schema = f"part int, path string, place long, n_tokens long, doc_id {kind}"
    return written(index.mapInPandas(write, schema), "token-index")


def with_starts(index: DataFrame) -> DataFrame:
    """The index with ``start``: how many ids all documents before each one have."""
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(F.col("part").alias("p"), F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return index.join(offsets, F.col("part") == F.col("p")).withColumn("start", F.col("offset") + F.col("place"))


def read_checksums(index: DataFrame) -> DataFrame:
    """The index with ``ids_crc32``, the checksum of each document's ids as 32-bit integers, read from the files."""
    schema = index.withColumn("ids_crc32", F.lit(0).cast("long")).schema

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sums = np.zeros(len(frame), dtype=np.int64)
            for path, rows in frame.reset_index(drop=True).groupby("path"):
                file = TokenFile(path)
                for i, at, n in zip(rows.index, rows["place"], rows["n_tokens"]):
                    sums[i] = zlib.crc32(file.ids(at, n).astype("<u4"))
            yield frame.assign(ids_crc32=sums)

    return index.mapInPandas(read, schema)


def token_file_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's ids stand among all ids, their number and their checksum, from written files."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    index = read_checksums(write_token_files(docs, tokenizer, end_id=2))
    return with_starts(index).select("doc_id", "start", "n_tokens", "ids_crc32")
