"""The pipeline from documents to sequences over the small tables."""

import os

import corpus_pipeline


def test_pipeline_keeps_columns_and_packs_everything(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, sf01), name.replace(" ", "_"))
        assert docs.columns == columns and 0.5 * before < docs.count() <= before
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf01)
    assert pieces.select("doc_id").distinct().count() == docs.count()


def test_sequences_hold_the_tokens_of_their_documents(spark, sf01):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {1: "Two words", 2: "longer " * 3000 + "é", 3: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    ids = {i: [] for i in texts}
    for r in corpus_pipeline.training_sequences(spark, docs, sf01).orderBy("doc_id", "piece").collect():
        assert len(r.ids) == r.length
        ids[r.doc_id] += r.ids
    assert {i: tokenizer.decode(own[:-1]) for i, own in ids.items()} == texts


def test_one_row_of_each_group_keeps_its_text(spark, sf01):
    text, near, other = ([f"{w}{i}" for i in range(80)] for w in ("word", "word", "other"))
    near[-1] = "changed"
    rows = [(1, text), (1, text), (1, near), (2, text), (None, other), (None, other)]
    docs = spark.createDataFrame([(i, " ".join(t), "en", "made up", 0) for i, t in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    one = corpus_pipeline.written(corpus_pipeline.one_of_each_group(spark, docs, sf01), "one")
    left = {r.doc_id: r.text for r in corpus_pipeline.no_repeated_passages(spark, one, sf01).collect()}
    assert one.count() == 2 and left[None] == " ".join(other) and left[1] in (" ".join(text), " ".join(near))
