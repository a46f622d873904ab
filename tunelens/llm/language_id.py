"""Language identification with a linear-chain conditional random field.

Each word gets a score for each language from its affixes, character n-grams and
membership in the languages' lexicons; learned transitions say how languages follow one
another, so switches within a text are found.  Forward-backward turns both into
probabilities for every word, and a document has the language of most of them.

The field is trained in one task on a bounded sample of labelled documents.
Prediction reads whole texts where they are scanned, without a shuffle.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelens.llm.common import free_name, read_columns
from tunelens.llm.token_counts import portions
from tunelens.session import prefer_small_batches

UNDETERMINED = "und"
#: Hashed features, words labelled in one chain, and words whose scores a worker remembers.
BUCKETS, LONGEST_CHAIN, REMEMBERED = 1 << 15, 64, 300_000
#: Characters of text handled at once; idle workers keep what the largest such run needed.
AT_ONCE = 500_000
_WORD = re.compile(r"[^\W\d_]+|\n")


def word_features(words: list[str], lexicons: dict[str, list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of lower-cased words, and the word that has each: affixes, n-grams and the lexicons that hold it."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    letters = np.frombuffer(f"^{'$^'.join(words)}$".encode("utf-32-le"), "<u4").astype(np.uint64)
    owner, ends = np.repeat(np.arange(len(words)), sizes), np.cumsum(sizes)
    left = np.repeat(ends, sizes) - np.arange(len(letters))  # characters up to the end of the word
    found, owners, code = [], [], letters
    for n in (2, 3, 4):
        code = code[:-1] * np.uint64(1_000_003) + letters[n - 1:]
        grams = np.flatnonzero(left[:len(code)] >= n) if n < 4 else np.zeros(0, np.int64)
        whole = sizes >= n
        for kind, at in enumerate((grams, (ends - sizes)[whole], (ends - n)[whole])):  # n-grams, prefixes, suffixes
            found.append(code[at] * np.uint64(3) + np.uint64(kind))
            owners.append(owner[at])
    held = np.array([(i, k) for i, w in enumerate(words) for k in lexicons.get(w, ())], np.int64).reshape(-1, 2)
    hashes = np.concatenate([*found, held[:, 1].astype(np.uint64)]) * np.uint64(0x9E3779B97F4A7C15)
    return (hashes >> np.uint64(49)).astype(np.int64) % BUCKETS, np.concatenate([*owners, held[:, 0]])


def word_scores(features: tuple[np.ndarray, np.ndarray], weights: np.ndarray, n_words: int) -> np.ndarray:
    """Sum of the weights of each word's features, for each language."""
    flat, owner = features
    return np.stack([np.bincount(owner, w[flat], n_words) for w in weights.T], axis=1)


def chains_of(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut word numbers (-1: line feed) into chains: positions of words, starts and lengths of chains among them."""
    at = np.flatnonzero(words >= 0)
    line = np.cumsum(words < 0)[at]
    new = np.append(True, (np.diff(line) > 0) | (np.diff(texts[at]) > 0)) if len(at) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    within = np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))
    starts = np.flatnonzero(within % LONGEST_CHAIN == 0)
    return at, starts, np.diff(np.append(starts, len(at)))


def forward_backward(scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label for each word, and the expected number of each transition, over all chains at once."""
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(transitions)
    ahead, back, moves = np.empty_like(emit), np.ones_like(emit), np.zeros_like(step)
    active = np.searchsorted(-sizes, -np.arange(int(sizes[0])), side="left")  # chains longer than t
    for t, n in enumerate(active):
        rows = starts[:n] + t
        now = emit[rows] if t == 0 else (ahead[rows - 1] @ step) * emit[rows]
        ahead[rows] = now / now.sum(axis=1, keepdims=True)
    for n, t in zip(active[:0:-1], range(len(active) - 1, 0, -1), strict=True):
        rows = starts[:n] + t
        now = emit[rows] * back[rows]
        before = now @ step.T
        total = (ahead[rows - 1] * before).sum(axis=1, keepdims=True)
        moves += (ahead[rows - 1] / total).T @ now * step
        back[rows - 1] = before / before.sum(axis=1, keepdims=True)
    both = ahead * back
    return both / both.sum(axis=1, keepdims=True), moves


class LanguageField:
    """The trained field, and the scores of words met so far."""

    def __init__(self, languages: list[str], lexicons: dict[str, list[int]], weights: np.ndarray, transitions: np.ndarray) -> None:
        self.languages, self.lexicons, self.weights, self.transitions = languages, lexicons, weights, transitions
        self._forget()

    def _forget(self) -> None:
        self.index, self.scores = {"\n": -1}, np.zeros((0, len(self.languages)), np.float32)

    def _learn(self, new: list[str]) -> None:
        known = [w for w in new if any(map(str.isalpha, w))]
        self.index.update(dict.fromkeys(new, -1))
        self.index.update(zip(known, range(len(self.scores), len(self.scores) + len(known)), strict=True))
        if known:
            new_scores = word_scores(word_features(known, self.lexicons), self.weights, len(known))
            self.scores = np.concatenate([self.scores, new_scores.astype(np.float32)])

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The language of each text, the mean probability of its words for it, and that for each word's own likeliest language."""
        if len(self.index) > REMEMBERED:
            self._forget()
        words = [_WORD.findall(t.lower()) for t in texts]
        if new := list({w for own in words for w in own if w not in self.index}):
            self._learn(new)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        numbers = np.fromiter((self.index[w] for own in words for w in own), np.int64, int(sizes.sum()))
        text = np.repeat(np.arange(len(texts)), sizes)
        at, starts, lengths = chains_of(numbers, text)
        if not len(at):
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        labels, _ = forward_backward(self.scores[numbers[at]], self.transitions, starts, lengths)
        found = np.bincount(text[at], minlength=len(texts))
        means = np.stack([np.bincount(text[at], p, minlength=len(texts)) for p in labels.T.astype(np.float64)], axis=1) / np.maximum(found, 1)[:, None]
        best = means.argmax(axis=1)
        names = [self.languages[k] if n else UNDETERMINED for k, n in zip(best, found, strict=True)]
        sure = np.bincount(text[at], labels.max(axis=1).astype(np.float64), len(texts)) / np.maximum(found, 1)
        return names, np.clip(np.where(found > 0, means[np.arange(len(best)), best], 0.0), 0.0, 1.0), sure


def fit_field(texts: list[str], labels: list[str], passes: int = 30, lexicon_words: int = 200) -> LanguageField:
    """Train on texts of one known language each, by gradient steps on the likelihood of their words' labels.

    Every fifth line is joined to the next line of another language, so that switches occur in training too.
    """
    languages = sorted({*labels})
    lines = [(languages.index(label), w) for t, label in zip(texts, labels, strict=True) for line in t.lower().split("\n")
             if (w := [x for x in _WORD.findall(line) if any(map(str.isalpha, x))])]
    counts = [Counter(w for k, own in lines if k == j for w in own) for j in range(len(languages))]
    lexicons: dict[str, list[int]] = {}
    for k, c in enumerate(counts):
        for w, _ in sorted(c.items(), key=lambda x: (-x[1], x[0]))[:lexicon_words]:
            lexicons.setdefault(w, []).append(k)
    others = {k: [w for j, w in lines if j != k] for k in range(len(languages))}
    names = {id(w): j for j, w in lines}
    chains = []
    for n, (k, w) in enumerate(lines):
        chain = [(x, k) for x in w]
        if n % 5 == 0 and others[k]:
            guest = others[k][n % len(others[k])]
            chain += [(x, names[id(guest)]) for x in guest]
        chains += [chain[i:i + LONGEST_CHAIN] for i in range(0, len(chain), LONGEST_CHAIN)]
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for c in chains for w, _ in c))}
    number = np.array([vocabulary[w] for c in chains for w, _ in c])
    truth = np.eye(len(languages))[[k for c in chains for _, k in c]]
    sizes = np.array([len(c) for c in chains])
    starts = np.cumsum(sizes) - sizes
    inner = np.ones(len(number), bool)
    inner[starts] = False
    seen = truth[np.flatnonzero(inner) - 1].T @ truth[inner]
    flat, owner = features = word_features([*vocabulary], lexicons)
    weights, transitions = np.zeros((BUCKETS, len(languages))), np.zeros((len(languages),) * 2)
    past_w, past_t = np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)
    for _ in range(passes):
        labels_now, moves = forward_backward(word_scores(features, weights, len(vocabulary))[number], transitions, starts, sizes)
        missing = np.stack([np.bincount(number, x, len(vocabulary)) for x in (truth - labels_now).T], axis=1)
        slope = np.stack([np.bincount(flat, x[owner], BUCKETS) for x in missing.T], axis=1) - 0.01 * weights
        slope_t = seen - moves - 0.01 * transitions
        past_w += slope ** 2
        past_t += slope_t ** 2
        weights += 0.2 * slope / np.sqrt(past_w)
        transitions += 0.2 * slope_t / np.sqrt(past_t)
    return LanguageField(languages, lexicons, weights.astype(np.float32), transitions.astype(np.float32))


def held_out(key: Column) -> Column:
    """Whether a document is kept from training: a third of all, by checksum of its key."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def train_language_field(labelled: DataFrame, texts_each: int = 80, longest: int = 4000) -> LanguageField | None:
    """Fit the field to rows (``text``, ``lang``); None if no row has a word and a label.

    At most ``texts_each`` texts of up to ``longest`` characters stand for each language, chosen by a hash.
    """
    usable = labelled.where("lang is not null").where(F.length("text").between(1, longest)).select("lang", "text", F.xxhash64("text").alias("h")).distinct()
    chosen = (usable.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("h", "text"))).where(F.col("n") <= texts_each)
              .orderBy("lang", "n").select("lang", "text"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True) if any(map(str.isalpha, r[1]))]
        if rows:
            field = fit_field([t for _, t in rows], [k for k, _ in rows])
            packed = pickle.dumps((field.languages, field.lexicons, field.weights, field.transitions))
            yield pa.RecordBatch.from_pydict({"field": pa.array([packed], pa.binary())})

    rows = chosen.coalesce(1).mapInArrow(fit, "field binary").collect()
    return LanguageField(*pickle.loads(rows[0][0])) if rows else None


def language(text: Column, field: LanguageField | None) -> Column:
    """Struct (lang, score, sure) of a text, see ``predict``: ``und`` and 0 without a letter, for a null text, or without a trained field."""
    kind = "struct<lang:string,score:double,sure:double>"
    if field is None:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("sure"))
    parts = (field.languages, field.lexicons, field.weights, field.transitions)

    @F.pandas_udf(kind)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = LanguageField(*parts)
        for batch in batches:
            found = [own.predict(run) for run in portions(batch.tolist(), AT_ONCE)]
            yield pd.DataFrame({"lang": [k for names, _, _ in found for k in names],
                                **{c: np.concatenate([np.zeros(0), *(f[i] for f in found)]) for i, c in ((1, "score"), (2, "sure"))}})

    return predict(F.coalesce(text, F.lit("")))


def identify_languages(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, held_out, lang_pred, score) for each row with ``text`` and ``lang``, from a field trained on rows not held out.

    Only the text is used to predict.  Ties go to the language that comes first in the alphabet.  Repeated
    rows are judged alike.  An empty table gives an empty result.  Other columns are ignored.
    """
    prefer_small_batches(docs.sparkSession)
    field = train_language_field(docs.where(~held_out(F.col(key))).select("text", "lang"))
    said = docs.select(key, held_out(F.col(key)).alias("held_out"), language(F.col("text"), field).alias("said"))
    return said.select(key, "held_out", F.col("said.lang").alias("lang_pred"), "said.score")


def keep_identified(docs: DataFrame, key: str = "doc_id", least_sure: float = 0.8, least_score: float = 0.6) -> DataFrame:
    """The rows of ``docs``, columns unchanged, whose words are of known languages.

    Words of an unknown language waver between the known ones, so a text must be sure of its words on average:
    ``least_sure`` of the way from chance (1 / number of languages) to certainty.  A text that switches between known
    languages stays.  ``least_score`` of that way is enough if the words agree on one language.  With one known language, or none for want of labels, nothing can be told apart and all texts
    with a letter stay.
    """
    prefer_small_batches(docs.sparkSession)
    field = train_language_field(docs.where(~held_out(F.col(key))).select("text", "lang"))
    if field is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    said, chance = free_name(docs, "said"), 1 / len(field.languages)
    return docs.withColumn(said, language(F.col("text"), field)).where(
        (F.col(f"{said}.sure") >= chance + least_sure * (1 - chance)) | (F.col(f"{said}.score") >= chance + least_score * (1 - chance))).drop(said)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every stored document."""
    return identify_languages(read_columns(spark, data_dir, "documents", ["doc_id", "text", "lang"]))
