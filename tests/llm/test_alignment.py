"""Aligned tokens of two tokenizers against sets of byte positions."""

import hashlib
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from tunelens.llm.alignment import align_tokens, token_groups
from tunelens.llm.common import tokenizer_file
from tunelens.llm.token_files import BYTE_LETTERS

#: Made-up texts: strings of special tokens, odd blanks, bytes that no piece holds, and one that has no way back.
TEXTS = ["The quick brown fox", "the quick brown fox jumped <|endoftext|> over </s> 12345 dogs", "Ünïcödé — 東京 🎉🎉 naïve", "  two  spaces\n\n\ttab ",
         "a mark ▁ for spaces", "", None, " ", "x" * 300, "=" * 77 + " " * 40 + "end", "\x00 zero", "The quick brown fox", "word " * 3000 + "the end"]


def plain_alignment(texts, path_a, path_b):
    """The expected columns of each text, from the bytes that every token covers."""
    a, b = Tokenizer.from_file(path_a), sentencepiece.SentencePieceProcessor(model_file=path_b)
    a.encode_special_tokens = True
    letters = {chr(c): x for x, c in BYTE_LETTERS.items()}
    rows, counts = [], Counter()
    for text in texts:
        whole = f" {text}".encode() if text else b""
        ids = a.encode(whole.decode(), add_special_tokens=False).ids, b.encode(text or "")
        parts = [[bytes(letters.get(c, ord(c) % 256) for c in a.id_to_token(i)) for i in ids[0]],
                 [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]]
        if not text or b"".join(parts[0]) != whole or b"".join(parts[1]) != whole:
            rows.append(((), (), [], []))
            continue
        at = [[k for k, p in enumerate(x) for _ in p] for x in parts]  # which token covers each byte
        links = sorted({*zip(*at)})
        groups, start = [], (0, 0)
        for i in range(len(whole)):
            if i + 1 == len(whole) or all(x[i] != x[i + 1] for x in at):
                ends = at[0][i] + 1, at[1][i] + 1
                groups.append("|".join(",".join(map(str, own[s:e])) for own, s, e in zip(ids, start, ends)))
                start = ends
        pairs = [(ids[0][x], ids[1][y]) for x, y in links]
        counts.update({*pairs})
        rows.append((*ids, groups, pairs))
    most = Counter()
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    return [(len(x), len(y), len(groups), len(pairs), sum(counts[p] == most[p[0]] for p in pairs), sum(counts[p] for p in pairs),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for x, y, groups, pairs in rows]


def test_alignment_equals_byte_positions(spark):
    paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, batch string, n_a int")
    want = plain_alignment(TEXTS, *paths)
    got = {r[0]: tuple(r)[1:] for r in align_tokens(docs.repartition(3), *paths).collect()}
    assert got == dict(enumerate(want))
    assert want[0][0] > 0 and want[4] == want[5] == (0, 0, 0, 0, 0, 0, "")
    groups = {r[0]: r[1] for r in token_groups(docs, *paths).collect()}
    assert all(hashlib.sha256(groups[i].encode()).hexdigest() == w[-1] for i, w in enumerate(want) if w[-1])
    assert align_tokens(docs.limit(0), *paths).count() == 0
