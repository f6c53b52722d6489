"""Store documents as token ids in compact files that give back single documents.

Documents are ordered by id and encoded, and every id array is compressed on its own, so one
document can be read without its neighbours. Short arrays compress badly alone; therefore all
share a zstandard dictionary trained on arrays of the same corpus. A file names its dictionary
by hash and ends with an index of documents, offsets and lengths.

Files are written in parallel. A table lists those that count, so a task that runs twice leaves
a file that nothing refers to.
"""

from __future__ import annotations

import hashlib
import os
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopwave.llm.web_archive import _store
from shopwave.session import shared_folder, stored, table_path

MAGIC = b"TOKENID1"
ROLL_BYTES = 256 << 20
BATCH_BYTES = 8 << 20
#: The dictionary is trained on at most about this many documents, and this much of each.
SAMPLE_DOCUMENTS, SAMPLE_IDS = 2000, 2048
DICTIONARY_BYTES = 1 << 16
#: Distinct words remembered per Python process, with their ids.
REMEMBERED = 3 << 19
_FOOTER = struct.Struct("<32sBQQ8s")  # dictionary hash, bytes an id, documents, start of the index, magic


class WordEncoder:
    """Encodes texts word by word, each distinct word once. That needs a vocabulary that drops
    white space; under any other, whole texts are encoded."""

    def __init__(self, vocabulary: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._drops_spaces = self._encode(["a b \n", " a"])[0] == sum(self._encode(["a", "b"]), []) and not self._encode([" \n "])[0]
        self._end = end_id
        self._forget()

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        """Keep only the end mark, as if it were the word in slot 0. The ids of slot i are
        ``pool[starts[i]:starts[i + 1]]``."""
        self._slots: dict[str, int] = {}
        self._pool, self._starts = np.array([self._end], np.uint32), np.array([0, 1])

    def _slots_of(self, words: list[str]) -> np.ndarray:
        if len(self._slots) > REMEMBERED:
            self._forget()
        slots = self._slots
        new = [w for w in words if w not in slots]
        pools, sizes = [self._pool], []
        for a in range(0, len(new), 4096):
            ids = self._encode(new[a:a + 4096])
            sizes += map(len, ids)
            pools.append(np.fromiter(chain.from_iterable(ids), np.uint32))
        slots.update(zip(new, range(len(self._starts) - 1, len(self._starts) - 1 + len(new))))
        self._starts = np.concatenate((self._starts, self._starts[-1] + np.cumsum(sizes, dtype=np.int64)))
        self._pool = np.concatenate(pools)
        return np.fromiter(map(slots.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of every text, with the end id behind them. Nulls are empty."""
        texts = texts.fill_null("")
        if not self._drops_spaces:
            yield from (np.array(ids + [self._end], np.uint32) for ids in self._encode(texts.to_pylist()))
            return
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        flat = words.flatten().dictionary_encode()
        slots = self._slots_of(flat.dictionary.to_numpy(zero_copy_only=False).tolist())[flat.indices.to_numpy()]
        bounds = np.concatenate(([0], np.cumsum(pc.list_value_length(words).to_numpy())))
        for a, b in zip(bounds[:-1], bounds[1:]):
            slot = np.append(slots[a:b], 0)
            starts = self._starts[slot]
            size = self._starts[slot + 1] - starts
            ends = np.cumsum(size)
            yield self._pool[np.repeat(starts - ends + size, size) + np.arange(ends[-1])]


@lru_cache(1)
def _encoder(vocabulary: str, end_id: int) -> WordEncoder:
    """One encoder per Python process: later tasks know the words of earlier ones."""
    return WordEncoder(vocabulary, end_id)


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A shared dictionary for arrays like ``samples``. Too few to train on serve as they are."""
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def _codec(kind, dictionary: bytes):
    return kind(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else kind()


class TokenFileWriter:
    """Writes one file. ``id_bytes`` is 2 for vocabularies below 65,536 ids, else 4."""

    def __init__(self, out, dictionary: bytes, id_bytes: int):
        self._out, self._dictionary, self._id_bytes = out, hashlib.sha256(dictionary).digest(), id_bytes
        self._compressor = _codec(zstandard.ZstdCompressor, dictionary)
        self._index: list[tuple[int, int, int]] = []
        self.tokens, self.size = 0, out.write(MAGIC) or len(MAGIC)

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        frame = self._compressor.compress(ids.astype(f"<u{self._id_bytes}").tobytes())
        self._out.write(frame)
        self._index.append((doc_id, self.size, len(ids)))
        self.size, self.tokens = self.size + len(frame), self.tokens + len(ids)

    def close(self) -> tuple[int, int, int]:
        """Write the index. Returns the first document, how many there are, and their tokens."""
        self._out.write(np.array(self._index, "<i8").tobytes())
        self._out.write(_FOOTER.pack(self._dictionary, self._id_bytes, len(self._index), self.size, MAGIC))
        self._out.close()
        return self._index[0][0], len(self._index), self.tokens


class TokenFile:
    """Reads documents of one file, each without the others."""

    def __init__(self, file, dictionary: bytes):
        self._file = file
        end = file.size() - _FOOTER.size
        file.seek(end)
        digest, self._id_bytes, n, self._frames_end, magic = _FOOTER.unpack(file.read(_FOOTER.size))
        if magic != MAGIC or digest != hashlib.sha256(dictionary).digest():
            raise ValueError("not a file of token ids, or of another dictionary")
        file.seek(self._frames_end)
        self.doc_ids, self._starts, self._lengths = np.frombuffer(file.read(end - self._frames_end), "<i8").reshape(n, 3).T
        self._decompressor = _codec(zstandard.ZstdDecompressor, dictionary)

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, place: int) -> np.ndarray:
        """The ids of the document at ``place`` in the index."""
        start = int(self._starts[place])
        end = int(self._starts[place + 1]) if place + 1 < len(self) else self._frames_end
        self._file.seek(start)
        ids = np.frombuffer(self._decompressor.decompress(self._file.read(end - start)), f"<u{self._id_bytes}")
        if len(ids) != self._lengths[place]:
            raise ValueError(f"document {self.doc_ids[place]} is damaged")
        return ids.astype("<u4")

    def find(self, doc_id: int) -> np.ndarray | None:
        """The ids of the first document called ``doc_id``, or None."""
        place = int(np.searchsorted(self.doc_ids, doc_id))
        return self[place] if place < len(self) and self.doc_ids[place] == doc_id else None


def _samples(docs: DataFrame, vocabulary: str, end_id: int, id_bytes: int) -> list[bytes]:
    """Serialized ids of documents picked by a hash of their id and text."""
    def run(batches):
        encoder = _encoder(vocabulary, end_id)
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"ids": [ids[:SAMPLE_IDS].astype(f"<u{id_bytes}").tobytes() for ids in encoder.encode(batch.column("text"))]},
                                             pa.schema([("ids", pa.binary())]))

    share = SAMPLE_DOCUMENTS / max(1, docs.count())
    picked = docs if share >= 1 else docs.where(F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1 << 40)) < int(share * (1 << 40)))
    return sorted(row.ids for row in picked.select("text").mapInArrow(run, "ids binary").toLocalIterator())


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int) -> DataFrame:
    """Write ``doc_id, text`` of all ``docs`` as token ids into ``folder``, which all executors
    reach. Returns the files in order: ``file, first_doc_id, documents, tokens, start``, where
    ``start`` counts the ids in the files before.

    ``vocabulary`` is the content of a tokenizer's JSON file. Every document ends with
    ``end_id``. Null texts are empty; rows without doc_id are left out, since nothing could look
    them up; repeated doc_ids are kept, ordered by text. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    id_bytes = 2 if max(Tokenizer.from_str(vocabulary).get_vocab_size() - 1, end_id) < 1 << 16 else 4
    dictionary = train_dictionary(_samples(docs, vocabulary, end_id, id_bytes))
    store, path = _store(folder)
    with store.open_output_stream(f"{path}/dictionary", compression=None) as out:
        out.write(dictionary)

    def run(batches):
        encoder, writer, number = _encoder(vocabulary, end_id), None, 0
        store, path = _store(folder)

        def closed():
            first, documents, tokens = writer.close()
            return pa.RecordBatch.from_pydict({"file": [name], "first_doc_id": [first], "number": [number], "documents": [documents], "tokens": [tokens]})

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
                if writer is None:
                    name = f"{uuid.uuid4().hex}.ids"
                    writer = TokenFileWriter(store.open_output_stream(f"{path}/{name}", compression=None), dictionary, id_bytes)
                writer.add(doc_id, ids)
                if writer.size >= ROLL_BYTES:
                    yield closed()
                    writer, number = None, number + 1
        if writer is not None:
            yield closed()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = stored(ordered.mapInArrow(run, "file string, first_doc_id long, number long, documents long, tokens long"))
    before = Window.orderBy("first_doc_id", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0))).drop("number")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Read back what ``write_token_files`` listed: ``doc_id, start, ids`` per document, where
    ``ids`` are unsigned 32-bit integers, lowest byte first, and ``start`` counts all ids before."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def run(batches):
        store, path = _store(folder)
        with store.open_input_stream(f"{path}/dictionary", compression=None) as file:
            dictionary = file.read()
        for name, start in (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))):
            with store.open_input_file(f"{path}/{name}") as file:
                documents, rows, size = TokenFile(file, dictionary), [], 0
                for place, doc_id in enumerate(documents.doc_ids.tolist()):
                    ids = documents[place]
                    rows.append((doc_id, start, ids.tobytes()))
                    start, size = start + len(ids), size + 4 * len(ids)
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    spread = files.select("file", "start").repartition(max(1, files.count()), "file")
    return spread.mapInArrow(run, "doc_id long, start long, ids binary")


def read_tokenizer(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer's JSON file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_token_ids(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token ids, read the files back, and give each document's place,
    length and checksum."""
    folder = shared_folder(spark)
    files = write_token_files(spark.read.parquet(table_path(base, "documents")), folder, read_tokenizer(), end_id=2)
    return read_token_files(files, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
