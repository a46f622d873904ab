"""SentencePiece encoding and decoding with the tokenizers library.

The model file is parsed and rebuilt as a tokenizer: normaliser, the mark for
spaces, merges (BPE) or scores (unigram), and byte fallback.  Batches of distinct
words are encoded with the library's threads.  Each distinct word is also encoded
by SentencePiece itself, only to verify the ids: a document says whether both agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from tunelens.llm.common import read_columns, tokenizer_file
from tunelens.llm.piece_model import BYTE, CONTROL, SPACE, UNKNOWN, PieceModel, read_piece_model
from tunelens.llm.token_counts import portions
from tunelens.llm.unit_encoder import UnitEncoder
from tunelens.session import prefer_small_batches

#: Characters of text handled at once.
AT_ONCE = 500_000


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """The model as a tokenizer that encodes text without adding a leading space."""
    ids = {p: i for i, p in enumerate(model.pieces)}
    unknown = model.kinds.index(UNKNOWN)
    if model.unigram:
        core = models.Unigram([*zip(model.pieces, model.scores, strict=True)], unknown, model.byte_fallback)
    else:
        plain = {p: s for p, s, k in zip(model.pieces, model.scores, model.kinds, strict=True) if k not in (BYTE, CONTROL, UNKNOWN)}
        # merges of equal score go from left to right, so the one with the longest left part comes first
        splits = [(-score, -i, p[:i], p[i:]) for p, score in plain.items() for i in range(1, len(p)) if p[:i] in plain and p[i:] in plain]
        core = models.BPE(ids, [(left, right) for *_, left, right in sorted(splits)], unk_token=model.pieces[unknown],
                          fuse_unk=True, byte_fallback=model.byte_fallback)
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.remove_extra_blanks:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    tokenizer.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()])
    return tokenizer


def units_of(model: PieceModel) -> re.Pattern[str] | None:
    """Pattern of the stretches that a model encodes each on its own; None where only whole texts will do."""
    plain = not (model.unigram or model.charsmap or model.remove_extra_blanks)
    spans = any(SPACE in p.lstrip(SPACE) or "\n" in p for p in model.pieces)
    return re.compile("\n| *[^ \n]+| +") if plain and not spans else None


class PieceCodec:
    """Encodes and decodes as the model's own library does."""

    def __init__(self, path: str) -> None:
        self.model = read_piece_model(path)
        self.tokenizer = build_tokenizer(self.model)
        self.own = sentencepiece.SentencePieceProcessor(model_file=path)
        self.prefix = " " if self.model.dummy_prefix else ""
        units = units_of(self.model)
        self.by_word = units is not None
        self.encoder = UnitEncoder(self.tokenizer, units or re.compile("(?s).+"), expected=self._by_own_library)
        # what a model puts before a line feed does not depend on what follows it
        self.lead = "\n" if self.by_word else ""
        self.n_lead = len(self.own.encode(self.lead)) if self.lead else 0

    def _by_own_library(self, units: list[str]) -> list[list[int]]:
        cut = self.prefix if not self.by_word else ""
        return [ids[self.n_lead:] for ids in self.own.encode([self.lead + u.removeprefix(cut) for u in units], num_threads=1)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids one after the other, how many belong to each text, and whether both libraries agree on it."""
        return self.encoder.encode([self.prefix + t.replace(SPACE, " ") if t else "" for t in texts])

    def decode(self, ids: list[list[int]]) -> list[str]:
        return [t.removeprefix(self.prefix) for t in self.tokenizer.decode_batch(ids, skip_special_tokens=False)]


@lru_cache(maxsize=2)
def codec_for(path: str) -> PieceCodec:
    return PieceCodec(path)


def encode_pieces(docs: DataFrame, model_path: str, key: str = "doc_id") -> DataFrame:
    """(key, ids, n_tokens, agrees, round_trip) for each row with a ``text``.

    ``ids`` are the rebuilt tokenizer's; ``agrees``: SentencePiece gives the same for every word.  ``round_trip``: decoding the ids gives
    the text back, but that the model's mark for spaces comes back as a space.  A null or empty text has no
    ids, an empty table gives an empty result.  Each row is encoded on its own, so repeated rows and keys stay as they are.  Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(model_path)
        for batch in batches:
            at = 0
            for texts in portions(batch.column(1).to_pylist(), AT_ONCE):
                ids, sizes, agrees = codec.encode(texts)
                ends = np.append(0, np.cumsum(sizes))
                back = codec.decode([ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:], strict=True)])
                same = [a == b.replace(SPACE, " ") for a, b in zip(back, texts, strict=True)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(texts)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32))),
                    pa.array(sizes), pa.array(agrees), pa.array(same)], names=["key", "ids", "n_tokens", "agrees", "round_trip"])
                at += len(texts)

    key_type = docs.schema[key].dataType.simpleString()
    prefer_small_batches(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    coded = rows.mapInArrow(encode, f"key {key_type}, ids array<int>, n_tokens long, agrees boolean, round_trip boolean")
    return coded.withColumnRenamed("key", key)


def document_pieces(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode all stored documents: doc_id, n_tokens, agrees, round_trip, ids_hash."""
    docs = read_columns(spark, data_dir, "documents", ["doc_id", "text"])
    coded = encode_pieces(docs, tokenizer_file("piece_bpe_32k.model", tokenizers))
    return coded.select("doc_id", "n_tokens", "agrees", "round_trip", F.xxhash64("ids").alias("ids_hash"))
