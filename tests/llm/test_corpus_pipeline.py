import corpus_pipeline
from odd_rows import frame


def test_documents_without_id_or_with_a_shared_one_stay(spark):
    text = lambda k: " ".join(f"w{k}x{i}" for i in range(60))
    rows = [(i, text(k), "en", "s", *[None] * 4) for k, i in enumerate([None, None, 7, 7, 8])]
    docs = frame(spark, [*rows, rows[0], rows[2], (None, text(4), "en", "s", *[None] * 4)])
    once = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    key = lambda r: (str(r[0]), r[1])
    assert sorted(((r.doc_id, r.text) for r in once.collect()), key=key) == sorted((r[:2] for r in rows), key=key)
    mixed = corpus_pipeline.mix_sources(spark, once, "")
    assert mixed.columns == docs.columns and mixed.count() == len(rows)


def test_copies_with_four_fifths_of_the_runs_of_words_go(spark):
    words = [f"w{i}" for i in range(54)]  # 50 runs of five words, 45 of them without the changed word
    rows = [(1, " ".join(words)), (2, " ".join([*words[:25], "changed", *words[26:]]))]
    docs = frame(spark, [(*r, "en", "s", *[None] * 4) for r in rows])
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [1]
