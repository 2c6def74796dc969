"""Token alignment against a plain loop over tokens, on made-up texts with odd rows."""

import hashlib
import json
import os
import random
from collections import Counter

import pytest

from seqyard.llm import token_alignment


def byte_tokens(texts):
    """Ids and bytes of both tokenizers, straight from their libraries."""
    tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    folder = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    for t in texts:
        ids = a.encode(" " + (t or ""), add_special_tokens=False)
        spans, whole = ids.offsets, (" " + (t or "")).encode()
        pieces = b.encode(t or "", out_type=str)
        own = [bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode() for p in pieces]
        yield (ids.ids, lengths_of(ids.tokens), b.encode(t or ""), [len(x) for x in own]) if t and b"".join(own) == whole and spans else None


def lengths_of(tokens):
    return [len(t) for t in tokens]    # a byte-level token has one character for each byte


def expected(texts):
    rows, counts = [], Counter()
    for found in byte_tokens(texts):
        if found is None:
            rows.append(None)
            continue
        (a, size_a, b, size_b), i, j, links, groups = found, 0, 0, [], [([], [])]
        end_a, end_b = size_a[0], size_b[0]
        while True:
            links.append((a[i], b[j]))
            at = min(end_a, end_b)
            done_a, done_b = end_a == at, end_b == at
            if done_a:
                groups[-1][0].append(a[i])
            if done_b:
                groups[-1][1].append(b[j])
            if done_a and done_b:
                if i + 1 == len(a):
                    break
                groups.append(([], []))
            i, j = i + done_a, j + done_b
            end_a, end_b = end_a + (size_a[i] if done_a else 0), end_b + (size_b[j] if done_b else 0)
        counts.update(links)
        rows.append((len(a), len(b), links, groups))
    top = Counter()
    for (_, y), n in counts.items():
        top[y] = max(top[y], n)
    for r in rows:
        if r is None:
            yield (0,) * 6 + ("",)
        else:
            text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in r[3])
            yield (r[0], r[1], len(r[3]), len(r[2]), sum(counts[p] == top[p[1]] for p in r[2]), sum(counts[p] for p in r[2]),
                   hashlib.sha256(text.encode()).hexdigest())


def made_up_texts():
    rng = random.Random(8)
    parts = ["the", " house", "s", " ", "\n", "1", "!", "é", "日本", "😀", "\t", "ing", "²", "<|endoftext|>", "<s>", "<0x41>", "'s"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 60))) for _ in range(300)]
    return [*texts, None, "", " ", "a▁b", "x" * 20_000, texts[0], texts[0], json.dumps(texts[:50])]


@pytest.mark.parametrize("size", [token_alignment.CHUNK_BYTES, 500])
def test_alignment_equals_a_plain_loop(spark, monkeypatch, size):
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", size)
    texts = made_up_texts()
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, links string").repartition(3)
    found = {r[0]: tuple(r)[1:] for r in token_alignment.align_tokens(frame).collect()}
    assert [found[i] for i in range(len(texts))] == list(expected(texts))


def test_no_texts_and_only_empty_texts(spark):
    frame = spark.createDataFrame([(None, None), (1, "")], "doc_id int, text string")
    assert {tuple(r) for r in token_alignment.align_tokens(frame).collect()} == {(None, *[0] * 6, ""), (1, *[0] * 6, "")}
    assert token_alignment.align_tokens(frame.limit(0)).count() == 0
