import random

from eodlens.llm import decontamination as dec
from odd_rows import corpus, frame


def test_reworded_items_are_found_and_other_texts_are_not(spark, monkeypatch):
    monkeypatch.setattr(dec, "BLOCK_ITEMS", 4)  # several blocks of items
    pick = random.Random(8)
    word = lambda: "".join(pick.choice("abcdefghij") for _ in range(6))
    items = [(i, " ".join(word() for _ in range(24)) + ". " + " ".join(word() for _ in range(5)) + "?") for i in range(10)]
    docs = [r for r in corpus() if r[0] is not None]
    hosts = [r for r in docs if r[1] and len(r[1].split()) > 80]
    for i, text in items[:8]:
        words = text.split(" ")
        if i % 2:  # reworded: every sixth word changed, upper case, other punctuation
            words = [word() if k % 6 == 0 else w.upper() + "," for k, w in enumerate(words)]
        docs.append((9000 + i, f"{hosts[i][1]} {' '.join(words)} {hosts[i + 1][1]}", *[None] * 6))
    benchmark = spark.createDataFrame([*items, items[0], (None, "x"), (77, None), (78, "")], "item_id int, text string")
    got = dec.benchmark_leaks(frame(spark, docs), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(9000 + i, i) for i in range(8)]
    assert all(r.share == 1.0 for r in got if r.item_id % 2 == 0)


def test_many_items_are_found(spark):
    pick = random.Random(3)
    vocabulary = ["".join(pick.choice("abcdefghij") for _ in range(5)) for _ in range(5000)]
    words = lambda n: [pick.choice(vocabulary) for _ in range(n)]
    items = [words(40) for _ in range(3000)]
    docs = []
    for i in range(0, 3000, 10):
        copy = [pick.choice(vocabulary) if i % 20 and k % 7 == 3 else w for k, w in enumerate(items[i])]
        docs.append((i, " ".join(words(pick.randrange(50)) + copy + words(30)), *[None] * 6))
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id int, text string")
    found = {r.doc_id for r in dec.benchmark_leaks(frame(spark, docs), benchmark).collect() if r.doc_id == r.item_id}
    assert found >= set(range(0, 3000, 20))  # word for word
    assert len(found) >= 0.97 * len(docs)  # reworded


def test_short_items_are_found(spark):
    pick = random.Random(6)
    words = lambda n: ["".join(pick.choice("abcdefghij") for _ in range(5)) for _ in range(n)]
    items = [words(n) for n in (1, 2, 3, 5, 5, 8, 8, 12, 12, 18) for _ in range(10)]
    docs = []
    for i, item in enumerate(items):
        copy = [*item[:2], *words(1), *item[3:]] if len(item) > 4 and i % 2 else item
        docs.append((i, " ".join(words(70) + copy + words(70)), *[None] * 6))
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id int, text string")
    found = {(r.doc_id, r.item_id) for r in dec.benchmark_leaks(frame(spark, docs), benchmark).collect()}
    assert found == {(i, i) for i in range(len(items))}


def test_no_rows(spark):
    some = spark.createDataFrame([(1, "one two three")], "item_id int, text string")
    assert dec.benchmark_leaks(frame(spark, []), some).count() == 0
    assert dec.benchmark_leaks(frame(spark, corpus(5)), some.limit(0)).count() == 0


def test_common_subsequence():
    pick = random.Random(1)
    for _ in range(50):
        a, b = ([pick.randrange(5) for _ in range(pick.randrange(12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert dec.common_words(a, b) == best[-1][-1]
