"""Each corpus operator against a brute-force version, a round trip, or a public tokenizer, on small odd rows."""

import collections
import os
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from seqyard.llm import (byte_bpe, captures, license_scan, near_vectors, packing, quality_rules, repeats, sharding,
                         shingle_join, surrogates, word_ids)
from seqyard.llm.words import chunks
from seqyard.llm.work import components, may_be_among, written

SCHEMA = "doc_id bigint, text string, lang string, n_words string"  # the last name clashes with results
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def made_up_texts() -> list[str | None]:
    """Random word sequences with exact and near copies, shared passages and edge cases, made up for the tests."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeéñ") for _ in range(rng.randrange(1, 7))) for _ in range(400)]
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.randrange(1, 160))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=60))
    for i in range(0, 30, 3):
        own = texts[i].split(" ")
        own[len(own) // 2] = "changed"
        texts += [texts[i], " ".join(own), texts[i] + "\n" + passage]
    return texts + [None, "", " \n ", "A b", "a B", "ab " * 300, "x" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "x") for i, t in enumerate(made_up_texts())]
    own = " ".join(f"alone{i}" for i in range(60))
    unknown = ["a text without an id", rows[1][1] + " more", rows[3][1] + own, own, own + " more", own + " more"]
    return spark.createDataFrame([*rows, rows[0], *((None, t, None, None) for t in unknown)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def roots(n: int, links) -> list[int]:
    parent = list(range(n))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a, b in links:
        parent[top(a)] = top(b)
    return [top(i) for i in range(n)]


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 2)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 140)}}


def test_words_have_the_ids_of_the_whole_tokenizer():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [t or "" for t in made_up_texts()] + ["naïve café 東京 \U0001f600 it's\u00a0so\t\n  12,5 \x00\x7f"]
    ids, first = word_ids.WordIds(word_ids.by_model(tokenizer.model)).ids(texts)
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_few_edges_take_few_jobs(spark):
    edges = written(spark.createDataFrame([(i, i + 1) for i in range(40)], "a bigint, b bigint").repartition(8), "path")
    spark.sparkContext.setJobGroup("few edges", "components of a short path")
    try:
        assert components(edges).select("component").distinct().count() == 1
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("few edges")) < 60


def test_few_texts_are_held_at_once():
    texts = ["é" * 50_000, None, "x" * 900_000, *["ab " * 30_000] * 12]
    runs = list(chunks(t for t in texts))
    assert [t for _, run in runs for t in run] == [(t or "").encode() for t in texts]
    assert all(len(run) == 1 or sum(map(len, run)) <= 1 << 19 for _, run in runs)


@pytest.mark.parametrize("pct", [50, 80, 85, 95])
def test_similar_sets_share_a_signature_and_others_do_not(pct):
    rng = np.random.default_rng(pct)
    pairs = 0
    for n in (2 ** rng.uniform(1, 10, 400)).astype(int):
        one = np.unique(rng.integers(0, 1 << 64, n, dtype=np.uint64))
        most = (100 - pct) * n // pct
        other = np.delete(one, rng.choice(n, min(n, int(rng.integers(0, most + 1))), replace=False))
        other = np.unique(np.append(other, rng.integers(0, 1 << 64, int(rng.integers(0, most + 1)), dtype=np.uint64)))
        shared = len(np.intersect1d(one, other))
        if 100 * shared >= pct * (n + len(other) - shared) and shared < max(n, len(other)):
            pairs += 1
            assert len(np.intersect1d(*shingle_join.signatures([one, other], pct)))
    assert pairs > 50
    # Texts with a few common phrases do not meet, however many there are.
    phrases = rng.integers(0, 1 << 64, 5, dtype=np.uint64)
    apart = [np.unique(np.append(phrases, rng.integers(0, 1 << 64, 400, dtype=np.uint64))) for _ in range(50)]
    if pct >= 80:
        signed = np.concatenate(shingle_join.signatures(apart, pct))
        assert len(signed) - len(np.unique(signed)) < 10


def test_texts_that_share_passages_do_not_meet_but_similar_ones_do(spark):
    rng = np.random.default_rng(3)

    def shingles(n):
        return rng.integers(0, 1 << 64, n, dtype=np.uint64)
    passages = [shingles(50) for _ in range(5)]
    sets = [np.unique(np.concatenate([passages[i % 5], shingles(450)])) for i in range(200)]
    near = np.unique(np.append(sets[7][40:], shingles(40)))
    rows = [(i, len(s), [p.view(np.int64).tolist() for p in levels])
            for i, (s, levels) in enumerate(zip([*sets, near], shingle_join.signed_parts([*sets, near], 80)))]
    described = spark.createDataFrame([*rows, rows[3]], "node bigint, n bigint, signed array<array<bigint>>")
    assert {tuple(r) for r in shingle_join.meetings(described, 80).distinct().collect()} == {(200, 7)}


def test_rows_that_a_join_needs_are_never_ruled_out(spark):
    numbers = [-2**63, -70000, -1, 0, 7, 8, 32767, 32768, 2**40 + 5, 2**63 - 1]
    rows = spark.createDataFrame([(n,) for n in [*numbers, *range(100, 1100)]], "n bigint")
    wanted = spark.createDataFrame([(n,) for n in numbers], "w bigint")
    found = {r.n for r in may_be_among(rows, F.col("n"), wanted, "likely").where("likely").collect()}
    assert found == set(numbers)
    assert may_be_among(rows, F.col("n"), wanted.limit(0), "likely").where("likely").isEmpty()


def test_similar_documents_equal_brute_force(docs, no_docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for _, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(low))
        sets.append({tuple(w[i:i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set()))
    top = roots(len(rows), [(a, b) for a in range(len(rows)) for b in range(a)
                            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])])
    least = collections.defaultdict(list)
    for t, (i, _) in zip(top, rows):
        least[t] += [i] if i is not None else []
    expected = collections.Counter((i, len(s), min(least[t], default=None)) for (i, _), s, t in zip(rows, sets, top))
    found = shingle_join.similar_documents(docs, 4, 85).select("doc_id", "n_shingles", "component_id")
    assert collections.Counter(map(tuple, found.collect())) == expected
    assert shingle_join.similar_documents(no_docs).count() == 0


def test_a_text_with_very_many_copies_is_one_group(spark):
    texts = (f"made up text number {i}" for i in range(100))
    text = next(t for t in texts if abs(shingle_join.fingerprint(shingle_join.shingle_sets([t.encode()], 5)[0])) > 1 << 62)
    copies = spark.range(140_000).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
    assert shingle_join.similar_documents(copies).groupBy("component_id").count().collect() == [(0, 140_000)]


def test_removed_repeats_equal_brute_force(docs, no_docs):
    texts = [(r.text or "").encode() for r in docs.collect()]
    counts = collections.Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    expected = collections.Counter()
    for t in texts:
        gone = np.zeros(len(t), dtype=bool)
        for i in range(len(t) - 199):
            if counts[t[i:i + 200]] > 1:
                gone[i:i + 200] = True
        expected[bytes(np.frombuffer(t, dtype=np.uint8)[~gone])] += 1
    assert collections.Counter(bytes(r.kept) for r in repeats.without_repeats(docs).collect()) == expected
    assert repeats.without_repeats(no_docs).count() == 0


def test_anchors_with_many_places_give_the_same_repeats(docs, monkeypatch):
    usual = {(r.doc_id, bytes(r.kept)) for r in repeats.without_repeats(docs).collect()}
    monkeypatch.setattr(repeats, "MANY", 1)
    assert {(r.doc_id, bytes(r.kept)) for r in repeats.without_repeats(docs).collect()} == usual


def test_a_passage_in_many_texts_gives_each_a_few_spans(spark, monkeypatch):
    rng = random.Random(4)
    own = [("".join(rng.choices("abcdefgh ", k=250)) + chr(33 + i), chr(33 + i) + "".join(rng.choices("abcdefgh ", k=250))) for i in range(30)]
    passage = "".join(rng.choices("ijklmnop ", k=900))
    frame = spark.createDataFrame([(i, a + passage + b) for i, (a, b) in enumerate(own)], "doc_id int, text string")
    monkeypatch.setattr(repeats, "MANY", 10)
    assert repeats.repeated_spans(frame).distinct().count() < 30 * 60
    assert {r.doc_id: bytes(r.kept).decode() for r in repeats.without_repeats(frame).collect()} == {i: a + b for i, (a, b) in enumerate(own)}


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 32))
    rows = [(i, (base[i % 40] + rng.normal(size=32) * (i // 40) * 0.03).astype(np.float32).tolist(), i % 2) for i in range(160)]
    rows += [(500, rows[0][1], 0), (501, None, 0), (502, [0.0] * 32, 0), (503, [float("nan")] * 32, 0), (504, rows[0][1], None), (505, [1.0], 0)]
    short = [(600 + i, (base[i, :8] * (1 + i % 2)).tolist(), 0) for i in (0, 1)] + [(610, base[0, :8].tolist(), 0)]  # another length
    ok = [(i, v, label) for i, v, label in rows if i < 501]
    unit = np.array([v for _, v, _ in ok], dtype=float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = [(a, b) for a, b in np.argwhere(unit @ unit.T >= 0.98).tolist() if a != b and ok[a][2] == ok[b][2]]
    top, n = roots(len(ok), links), collections.Counter(a for a, _ in links)
    least = {t: min(ok[i][0] for i, x in enumerate(top) if x == t) for t in top}
    expected = {i: (n[k], least[top[k]]) for k, (i, _, _) in enumerate(ok)} | {i: (0, i) for i in range(501, 506)}
    expected |= {600: (1, 600), 601: (0, 601), 610: (1, 600)}
    frame = spark.createDataFrame(rows + short, "vec_id bigint, embedding array<float>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_duplicates(frame).collect()}
    assert sum(found[i][0] for i in found) >= 0.9 * len(links)
    assert {i for i in found if found[i] != expected[i]} == set()
    assert near_vectors.near_duplicates(frame.limit(0)).count() == 0


def test_vectors_without_an_id_are_compared_too(spark):
    base = np.random.default_rng(6).normal(size=(30, 32))
    rows = [(i, v.tolist(), 0) for i, v in enumerate(base)] + [(None, (base[7] + 0.001).tolist(), 0)]
    found = near_vectors.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int"))
    assert {(r.vec_id, r.component_id) for r in found.where("n_links = 1").collect()} == {(7, 7), (None, 7)}


def test_license_places_equal_a_plain_scan(spark):
    texts = ["All rights reserved. ALL RIGHTS reserved", "cc BY-nc, cc-by", "GNU General Public License, version 3", "all rights", "", None]
    found = license_scan.license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [r.phrase_starts for r in found] == [[0, 3], [0, 3], [1], [], [], []]
    assert [",".join(r.labels) for r in found] == ["reserved", "cc-by,cc-by-nc", "gpl,gpl-3.0", "", "", ""]
    assert all(0 <= r.score <= 1 for r in found) and found[0].score == 1


def test_quality_measures_and_verdicts(spark, no_docs):
    rng = random.Random(1)
    good = [" ".join(rng.choices([f"word{k}" for k in range(50)], k=60)) for _ in range(80)]
    spoilt = [" ".join(f"{w}###" for w in t.split()) for t in good[:40]]
    rows = [*enumerate([*good, *spoilt, "one two\n\none two\n#", None])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("kept", F.lit("clash"))
    trusted = docs.where("doc_id < 40").select("doc_id")
    found = {r.doc_id: r for r in quality_rules.quality_rules(docs, trusted).collect()}
    assert all(found[i].kept for i in range(40, 80)) and not any(found[i].kept for i in range(80, 120))
    assert (found[120].n_words, found[120].word_chars, found[120].n_symbols, found[120].n_dup_lines) == (5, 13, 1, 1)
    assert found[121].n_words == 0 and found[121].base_failed and found[80].n_symbols == 180
    assert quality_rules.quality_rules(no_docs, trusted).count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_held_out_good_documents_are_kept_and_noisy_ones_are_not(spark, size):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], size)
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    good = quality_rules.trusted_ids(spark.read.parquet(f"{tables}/labels.parquet")).withColumn("held_out", F.xxhash64("doc_id") % 5 == 0)
    words = F.filter(F.split("text", r"\s+"), lambda w: w != "")
    noisy = 2 * F.size(F.filter(words, lambda w: w.rlike("[#*$%&|<>]"))) > F.size(words)
    judged = quality_rules.quality_rules(docs, good.where("not held_out")).where("not base_failed").withColumn("noisy", noisy)
    found = judged.join(good, "doc_id", "left").groupBy("noisy", F.coalesce("held_out", F.lit(False)).alias("held_out")).agg(
        F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    kept = {(r.noisy, r.held_out): r.kept for r in found}
    assert kept[True, False] == 0 and kept[False, True] >= 0.85


def test_a_further_shard_takes_keys_only_into_itself(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "k")
    for n in (1, 5, 15, 16, 17, 20):
        placed = sharding.shard_rows(sharding.shard_rows(rows, "k", sharding.layout(n)), "k", sharding.layout(n + 1), "next")
        if n >= 16:
            assert placed.where(f"shard != next and next != {n}").count() == 0
        sizes = [r["count"] for r in placed.groupBy("shard").count().collect()]
        assert len(sizes) == n and min(sizes) > 0.8 * 20_000 / n


def test_archives_give_back_every_page(spark):
    pages = [(3, "http://A.example/x y", "<p>é</p>"), (1, "http://a.example/", "<p>é</p>"), (2, None, None), (4, "b.example", ""), (4, "b.example", "")]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    folder = captures.job_dir(spark, "test-captures")
    index = captures.build_index(captures.write_archives(frame, folder), folder)
    found = captures.read_records(captures.find(frame, index, folder), folder).orderBy("page_id").collect()
    assert [(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in found] == [
        (1, "response", None, 9), (2, "response", None, 0), (3, "revisit", 1, 9), (4, "revisit", 2, 0), (4, "revisit", 2, 0)]
    asked = spark.createDataFrame([("http://a.example/",), ("http://none.example/",)], "url string")
    assert [bytes(r.payload).decode() for r in captures.read_records(captures.find(asked, index, folder), folder).collect()] == ["<p>é</p>"]


def test_ids_equal_the_public_tokenizer(docs):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    reference = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    odd = ["it's 'tis 'student you'll've 5's \"'s ''s", "日本語　テスト ١٢٣ 😀😀", "<|endoftext|>", "", "  a \n\n b  ", "x" * 500]
    odd += ["".join(rng.choices(["'", "s", "re", " ", "\n", "1", "!", "é", "ll", "\t", "²"], k=rng.randrange(1, 40))) for _ in range(500)]
    more = docs.sparkSession.createDataFrame([(t,) for t in odd], "text string")
    for r in byte_bpe.encode_and_decode(docs.select("text").union(more), path, keep=("text",)).collect():
        assert r.ids == reference.encode_ordinary(r.text or "") and r.n_tokens == len(r.ids)


def test_packing_is_gapless_and_small_plans_are_optimal(spark):
    rng = random.Random(4)

    def fewest(sizes, room, bins):
        if not sizes:
            return len(bins)
        tries = [fewest(sizes[1:], room, [*bins[:i], b + sizes[0], *bins[i + 1:]]) for i, b in enumerate(bins) if b + sizes[0] <= room]
        return min([*tries, fewest(sizes[1:], room, [*bins, sizes[0]])])
    for _ in range(60):
        room = rng.randrange(6, 25)
        sizes = [rng.randrange(1, room + 1) for _ in range(rng.randrange(1, 7))]
        made = packing.plan(np.bincount(sizes, minlength=room + 1), room)
        assert sorted(x for p, n in made for x in p * n) == sorted(sizes) and all(sum(p) <= room for p, _ in made)
        assert sum(n for _, n in made) == fewest(sizes, room, [])
    pieces = spark.createDataFrame([(i, rng.randrange(1, 33)) for i in range(500)], "id int, length bigint").repartition(4)
    placed = packing.pack(pieces, 32).toPandas().sort_values(["sequence_id", "offset"])
    before = placed.groupby("sequence_id")["length"].cumsum() - placed["length"]
    assert len(placed) == 500 and (before == placed["offset"]).all() and placed.groupby("sequence_id")["length"].sum().max() <= 32
    assert packing.pack(pieces.limit(0), 32).count() == 0


def test_surrogates_keep_format_and_identity(spark, docs):
    # All personal data here is made up.
    texts = ["Write to ann.lee7@mail.example or ANN.LEE7@mail.example, +1 (743) 555-3824.", "Card 4539 1488 0343 6467, 10.1.2.3; Mrs. Anna Lee",
             "call +1-743-555-3824, Mr Иван Петров", "version 2.0 of 1999-12", None, ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    out = [r.text for r in surrogates.with_surrogates(frame, key="k").orderBy("doc_id").collect()]
    assert out[3:] == texts[3:] and not re.search("(?i)ann|3824|1488|10.1.2.3|Иван", " ".join(out[:3]))
    one, two = re.findall(r"\S+@\S+?(?=[ ,])", out[0])
    assert one == two and re.sub(r"\D", "", out[0].split(", ")[1]) == re.sub(r"\D", "", out[2].split(",")[0])
    card = [int(c) for c in re.sub(r"\D", "", out[1].split(",")[0])]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(card[::-1])) % 10 == 0
    assert re.search(r"Card \d{4} \d{4} \d{4} \d{4}, \d+\.\d+\.\d+\.\d+; Mrs\. \w+a \w+", out[1]) and re.search(r"Mr [а-яА-Я]+н [а-яА-Я]+", out[2])
    assert surrogates.with_surrogates(docs).count() == docs.count()


def test_names_without_titles_and_addresses_after_numbers_are_replaced(spark):
    # All personal data here is made up.
    texts = ["Mrs. Anna Lee came. Anna Lee said, and Lee's dog; Anna left", "Mr Lee met Mr John Lee. Leeds stays",
             "+1 743 555 3824 192.168.10.7", "4539 1488 0343 6467 192.168.10.7"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    out = [r.text for r in surrogates.with_surrogates(frame, key="k").orderBy("doc_id").collect()]
    given, last = re.match(r"Mrs\. (\w+) (\w+) came", out[0]).groups()
    assert out[0] == texts[0].replace("Anna", given).replace("Lee", last) and "Anna" != given and "Lee" != last
    assert re.fullmatch(rf"Mr {last} met Mr \w+n {last}\. Leeds stays", out[1])
    assert re.fullmatch(r"\+\d \d{3} \d{3} \d{4} \d+\.\d+\.\d+\.\d+", out[2]) and not re.search(r"192|168|\.10\.7", out[2])
    assert re.fullmatch(r"(\d{4} ){4}\d+\.\d+\.\d+\.\d+", out[3]) and "192.168" not in out[3]


def test_every_text_comes_back_and_long_names_and_other_spellings_are_replaced(spark):
    # All personal data here is made up.
    texts = ["call +1 23 45.67.89.12.34 now", "Mr A" + "b" * 100_000 + " came", "743-555-3824 is +1 743-555-3824 and +17435553824",
             "ring +33 1 23.45.67.89 today", "Dr. Anna Lee met Mrs Anna Lee", "Prof Kim Ray and Kim", "x@" + "a." * 20_000 + "example", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    out = [r.text for r in surrogates.with_surrogates(frame, key="k").orderBy("doc_id").collect()]
    assert len(out) == len(texts) and out[7] is None and "45.67" not in out[0] and re.fullmatch(r"Mr [A-Z]\w{3,20} came", out[1])
    first, second, third = re.fullmatch(r"([\d-]+) is \+1 ([\d-]+) and \+1(\d+)", out[2]).groups()
    assert first == second == f"{third[:3]}-{third[3:6]}-{third[6:]}" and first != "743-555-3824"
    assert re.fullmatch(r"ring \+33 \d \d\d\.\d\d\.\d\d\.\d\d today", out[3]) and "23.45.67.89" not in out[3]
    name = re.fullmatch(r"Dr\. (\w+ \w+) met Mrs (\w+ \w+)", out[4])
    assert name[1] == name[2] and "Anna" not in out[4] and "Kim" not in out[5] and "@example.example" in out[6]


def test_piece_ids_equal_the_tokenizer_for_odd_texts(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference = tokenizers.Tokenizer.from_file(path)
    rng = random.Random(9)
    texts = ["<|endoftext|>", "a <|endoftext|>b\n\n<|endoftext|>", "it's 日本語 😀", "", None, "word " * 3000]
    texts += ["".join(rng.choices(["<|endoftext|>", "'s", " ", "\n", "1", "!", "é", "ing"], k=rng.randrange(1, 30))) for _ in range(200)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    pieces = packing.cut_into_pieces(frame, path).orderBy("doc_id", "piece").collect()
    ids = collections.defaultdict(list)
    for r in pieces:
        assert r.start == len(ids[r.doc_id]) and r.length == len(r.ids) <= packing.CAPACITY
        ids[r.doc_id] += r.ids
    assert [ids[i] for i in range(len(texts))] == [[*reference.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
