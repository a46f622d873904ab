"""Write token ids as compact binary files, and read them back.

Documents are encoded in key order and written as one file for each partition.
Each document is compressed on its own with a zstandard dictionary trained on
serialized id arrays of short documents, so one short document can be read without
its neighbours.  A file holds the hash of its dictionary, the compressed
documents, and an index of keys, offsets and lengths:

    magic | dictionary hash | documents ... | index (Arrow stream) | index offset | magic

Files have names of their own for each attempt of a task; the manifest table names
those of the attempts that counted.  A retried or lost task thus leaves no wrong data.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from tunelens.llm.common import read_columns, tokenizer_file
from tunelens.llm.token_counts import portions
from tunelens.llm.unit_encoder import UnitEncoder
from tunelens.session import materialize, new_work_path

MAGIC = b"TOKIDS01"
#: White space as the tokenizer's split pattern understands it.
WHITE = "\t-\r \x85\xa0  -     　"
#: Latin letters, and how the split pattern cuts what consists of them and visible ASCII characters.
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
LATIN_UNIT, LATIN_PARTS = re.compile(f" ?[!-~{LATIN}]+"), re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{LATIN}]+| ?[0-9]+| ?[^ 0-9{LATIN}]+")
#: Byte-level models write a byte as the Latin-1 character of its number if that is visible, else as the next character from 256 on.
BYTE_LETTERS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
#: Bytes of ids handed to Spark at once.
BATCH_BYTES = 8_000_000


def latin_encoder(model: models.Model) -> Callable[[str], list[int] | None]:
    """Encodes units of Latin letters and visible ASCII characters with the model alone, which skips the tokenizer's other steps."""

    def encode(unit: str) -> list[int] | None:
        if unit.isascii() and unit.removeprefix(" ").isalpha():  # most units: one word, of letters that stand for themselves
            return [t.id for t in model.tokenize(unit.replace(" ", chr(BYTE_LETTERS[32])))]
        if not LATIN_UNIT.fullmatch(unit):
            return None
        return [t.id for part in LATIN_PARTS.findall(unit) for t in model.tokenize(part.encode().decode("latin-1").translate(BYTE_LETTERS))]

    return encode


@lru_cache(maxsize=2)
def encoder_for(path: str, special: bool = True) -> UnitEncoder:
    """Encoder of a tokenizer file; only byte-level ones with the usual split pattern are cut into words.

    Without ``special``, strings of special tokens inside texts are plain text.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = not special
    settings = json.loads(tokenizer.to_str())
    before = settings["pre_tokenizer"] or {}
    by_word = before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"] and not settings["normalizer"]
    units = rf" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+" if by_word else r"(?s).+"
    return UnitEncoder(tokenizer, re.compile(units), [t["content"] for t in settings["added_tokens"] if special or not t["special"]],
                       quick=latin_encoder(tokenizer.model) if by_word else None)


def _file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path)


def train_dictionary(docs: DataFrame, tokenizer: str, key: str, width: int, samples: int = 1000,
                     longest: int = 4000, size: int = 65_536) -> bytes:
    """Dictionary for short id arrays, from at most ``samples`` texts of up to ``longest`` characters.

    The texts are chosen by a hash of key and text.  Too few of them for training serve as they are.
    """
    chosen = (docs.where(F.length("text").between(1, longest)).select("text", F.xxhash64(key, "text").alias("h"))
              .orderBy("h", "text").limit(samples).select("text"))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = [t for b in batches for t in b.column(0).to_pylist()]
        if texts:
            ids, sizes, _ = encoder_for(tokenizer).encode(texts)
            arrays = [x.astype(f"<u{width}").tobytes() for x in np.split(ids, np.cumsum(sizes)[:-1])]
            try:
                made = zstandard.train_dictionary(size, arrays).as_bytes()
            except zstandard.ZstdError:
                made = b"".join(arrays)[-size:]
            yield pa.RecordBatch.from_pydict({"dictionary": pa.array([made], pa.binary())})

    rows = chosen.coalesce(1).mapInArrow(train, "dictionary binary").collect()
    return bytes(rows[0][0]) if rows else b""


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", end_id: int = 2) -> DataFrame:
    """Encode the ``text`` of every row, write the files below ``folder``, and return their manifest.

    The manifest has a row for each file (shard, path, dictionary, n_docs, n_tokens); reading files by
    ``shard`` gives the documents in ascending ``key`` order, null keys first and rows with equal keys
    by text.  Every document ends with ``end_id``, so null and empty texts hold that id alone.  An empty
    table gives an empty manifest.  Other columns are ignored.
    """
    docs = docs.select(key, F.coalesce("text", F.lit("")).alias("text"))
    width = 2 if Tokenizer.from_file(tokenizer).get_vocab_size() <= 65_536 and end_id < 65_536 else 4
    dictionary = train_dictionary(docs, tokenizer, key, width)
    digest = hashlib.sha256(dictionary).digest()
    files, root = _file_system(folder)
    files.create_dir(root, recursive=True)
    dictionary_path = f"{folder}/{digest.hex()}.dictionary"
    with files.open_output_stream(f"{root}/{digest.hex()}.dictionary") as out:
        out.write(dictionary)
    key_type = docs.schema[key].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer)
        pack = zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(dictionary) if len(dictionary) >= 8 else None)
        files, root = _file_system(folder)
        name, keys, sizes, offsets, out = f"ids-{uuid.uuid4().hex}.bin", [], [], [len(MAGIC) + len(digest)], None
        for batch in batches:
            if out is None and batch.num_rows:
                out = files.open_output_stream(f"{root}/{name}")
                out.write(MAGIC + digest)
            keys.append(batch.column(0))
            for texts in portions(batch.column(1).to_pylist()):
                ids, counts, _ = encoder.encode(texts)
                for own in np.split(ids, np.cumsum(counts)[:-1]):
                    frame = pack.compress(np.append(own, end_id).astype(f"<u{width}").tobytes())
                    out.write(frame)
                    offsets.append(offsets[-1] + len(frame))
                    sizes.append(len(own) + 1)
        if out is not None:
            index = pa.table({"key": pa.chunked_array(keys), "offset": offsets[:-1], "n_tokens": sizes})
            buffer = pa.BufferOutputStream()
            with pa.ipc.new_stream(buffer, index.schema) as stream:
                stream.write_table(index)
            out.write(buffer.getvalue())
            out.write(struct.pack("<Q", offsets[-1]) + MAGIC)
            out.close()
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([TaskContext.get().partitionId()], pa.int32()), "path": [f"{folder}/{name}"], "dictionary": [dictionary_path],
                "width": pa.array([width], pa.int32()), "n_docs": [len(sizes)], "n_tokens": [sum(sizes)]})

    manifest = (docs.repartitionByRange(key).sortWithinPartitions(key, "text")
                .mapInArrow(write, "shard int, path string, dictionary string, width int, n_docs long, n_tokens long"))
    manifest = materialize(manifest, f"{folder}/manifest")
    return manifest.withMetadata("path", {"key_type": key_type})


class TokenFile:
    """One open file of ids: its index, and any of its documents."""

    def __init__(self, path: str, dictionary_path: str, width: int) -> None:
        files, name = _file_system(path)
        self.file, self.width = files.open_input_file(name), width
        files, name = _file_system(dictionary_path)
        with files.open_input_stream(name) as f:
            dictionary = f.read()
        head, size = self.file.read_at(len(MAGIC) + 32, 0), self.file.size()
        tail = self.file.read_at(8 + len(MAGIC), size - 8 - len(MAGIC))
        if head[:len(MAGIC)] != MAGIC or tail[8:] != MAGIC or head[len(MAGIC):] != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{path} is not a whole file of ids, or its dictionary is another one")
        self.end = struct.unpack("<Q", tail[:8])[0]
        self.index = pa.ipc.open_stream(self.file.read_at(size - 8 - len(MAGIC) - self.end, self.end)).read_all()
        self.offsets = np.append(self.index["offset"].to_numpy(), self.end)
        self.unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if len(dictionary) >= 8 else None)

    def documents(self, first: int, last: int) -> list[np.ndarray]:
        """Ids of the documents at positions ``first`` up to ``last`` of the index; only their bytes are read."""
        at = self.offsets[first:last + 1]
        data = self.file.read_at(int(at[-1] - at[0]), int(at[0]))
        return [np.frombuffer(self.unpack.decompress(data[a - at[0]:b - at[0]]), f"<u{self.width}") for a, b in zip(at[:-1], at[1:], strict=True)]


def read_token_files(manifest: DataFrame, key: str = "doc_id") -> DataFrame:
    """All documents of the files in ``manifest``: (key, start, n_tokens, ids).

    ``start`` counts the ids of all documents before; ``ids`` are little-endian unsigned 32-bit integers.
    """
    key_type = manifest.schema["path"].metadata["key_type"]
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    shards = manifest.withColumn("first", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    n_files = max(1, manifest.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            file = TokenFile(row["path"], row["dictionary"], row["width"])
            sizes = file.index["n_tokens"].to_numpy()
            starts = row["first"] + np.cumsum(sizes) - sizes
            portion = (np.cumsum(sizes) - sizes) * 4 // BATCH_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(sizes)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                ids = [x.astype("<u4").tobytes() for x in file.documents(a, b)]
                yield pa.RecordBatch.from_arrays([
                    pa.concat_arrays(file.index["key"].slice(a, b - a).chunks), pa.array(starts[a:b]), pa.array(sizes[a:b]), pa.array(ids, pa.binary()),
                ], names=[key, "start", "n_tokens", "ids"])

    return (shards.select("shard", "path", "dictionary", "width", "first").repartitionByRange(n_files, "shard")
            .mapInArrow(read, f"`{key}` {key_type}, start long, n_tokens long, ids binary"))


def document_token_files(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write the ids of all stored documents, read the files back, and give each document's place and checksum."""
    docs = read_columns(spark, data_dir, "documents", ["doc_id", "text"])
    manifest = write_token_files(docs, new_work_path(spark, "token-ids"), tokenizer_file("byte_bpe_50k.json", tokenizers))
    return read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
