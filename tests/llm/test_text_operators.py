import random
import re

from pyspark.sql import functions as F

from eodlens.llm.mixing import mixed_sample, rake
from eodlens.llm.repeated_chunks import repeated_chunks, without_repeated_chunks
from eodlens.llm.tool_calls import format_tool_chats
from eodlens.llm.toxicity import Lexicon, score_toxicity
from odd_rows import corpus, frame


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        row = _next(row, i, x, b)
    return row[-1]


def _next(row, i, x, b):
    after = [i + 1]
    for j, y in enumerate(b):
        after.append(min(row[j] + (x != y), row[j + 1] + 1, after[j] + 1))
    return after


def test_lexicon_finds_words_within_one_edit():
    pick = random.Random(4)
    entries = {"".join(pick.choice("abc") for _ in range(pick.randint(5, 7))): 1.0 for _ in range(12)}
    lexicon = Lexicon(entries)
    for _ in range(3000):
        word = "".join(pick.choice("abcd") for _ in range(pick.randint(5, 8)))
        assert (lexicon.find(word) is not None) == any(edits(word, e) <= 1 for e in entries), word
    assert Lexicon({"stem*": 2.0}).find("stemming") == ("stem*", 2.0, 0)


def test_toxicity_on_held_out_documents(spark):
    pick = random.Random(2)  # made-up texts; `zorgle` and `blatfink` stand for abusive words
    word = lambda: "".join(pick.choice("aeioulnrst") for _ in range(5))
    docs, labels = [], []
    for i in range(600):
        words, toxic = [word() for _ in range(30)], i % 4 == 0
        if toxic:
            words[pick.randrange(30)] = pick.choice(["zorgle", "blatfink"])
        docs.append((i, " ".join(words), *[None] * 6))
        labels.append((i, int(toxic)))
    docs += [(1001, "you zorgel blatfinck and zorglee", *[None] * 6), *[r for r in corpus(5) if r[0] is None], (1002, None, *[None] * 6)]
    got = score_toxicity(frame(spark, docs), spark.createDataFrame([*labels, (None, 1), (3000, None)], "doc_id int, toxic int"))
    rows = got.collect()
    assert len(rows) == len(docs) and all(0 <= r.score <= 1 for r in rows)
    found = {r.doc_id: r.predicted for r in rows}
    held_out = [r.doc_id for r in rows if r.held_out and r.doc_id is not None and r.doc_id < 600]
    assert len(held_out) > 50 and all(found[i] == (i % 4 == 0) for i in held_out)
    assert found[1001] == 1 and found[1002] == 0
    none = score_toxicity(frame(spark, docs[:3]), spark.createDataFrame([], "doc_id int, toxic int")).collect()
    assert [r.predicted for r in none] == [0, 0, 0]


def test_raking_meets_all_margins(spark):
    cells = spark.createDataFrame([(a, b, 10.0 * (i + 1)) for i, (a, b) in enumerate(
        (a, b) for a in "xyz" for b in "pq")], "source string, lang string, tokens double")
    targets = {"source": spark.createDataFrame([("x", 5.0), ("y", 3.0), ("z", 2.0)], "source string, target double"),
               "lang": spark.createDataFrame([("p", 1.0), ("q", 1.0)], "lang string, target double")}
    rows = rake(cells, targets, tolerance=1e-6).collect()
    share = lambda i, v: round(sum(r.wanted for r in rows if r[i] == v), 4)
    assert [share(rows[0].__fields__.index("source"), v) for v in "xyz"] == [0.5, 0.3, 0.2]
    assert [share(rows[0].__fields__.index("lang"), v) for v in "pq"] == [0.5, 0.5]


def test_sample_is_part_of_the_documents(spark):
    rows = corpus()
    got = mixed_sample(frame(spark, rows)).collect()
    assert 0 < len(got) <= len(rows) and all(0 < r.probability <= 1 for r in got)
    assert {r.doc_id for r in got} <= {r[0] for r in rows}
    assert mixed_sample(frame(spark, [])).count() == 0


def test_a_rare_source_does_not_shrink_the_sample(spark):
    rows = [(i, f"{i} " + "word " * 999, "en", f"s{i % 2}", *[None] * 4) for i in range(600)]
    rare = (1000, "word " * 20, "en", "rare", *[None] * 4)
    tokens = lambda **more: {r.doc_id: r.n_tokens for r in mixed_sample(
        frame(spark, [*rows, rare]), topic=F.lit("any"), **more).collect()}
    kept = tokens()
    assert kept[1000] == 20 and sum(kept.values()) > 0.9 * 600_000
    assert 0.4 * 600_000 < sum(tokens(tokens=300_000).values()) < 0.6 * 600_000


def test_repeated_passage_is_cut_from_later_documents(spark):
    pick = random.Random(9)
    line = lambda: " ".join("".join(pick.choice("abcdefg") for _ in range(4)) for _ in range(6))
    passage = [line() for _ in range(14)]
    docs = [(i, "\n".join([line() for _ in range(i + 1)] + (passage if i < 5 else []) + [line()]), *[None] * 6)
            for i in range(9)]
    found = repeated_chunks(frame(spark, docs + corpus(3)[-2:])).collect()
    texts = {r[0]: r[1].split("\n") for r in docs}
    assert {r.doc_id for r in found} == {1, 2, 3, 4}
    for r in found:
        assert r.of_doc_id < r.doc_id
        assert texts[r.doc_id][r.first_line:r.first_line + r.n_lines] == \
            texts[r.of_doc_id][r.of_first_line:r.of_first_line + r.n_lines]
    left = {r.doc_id: r.text for r in without_repeated_chunks(frame(spark, docs)).collect()}
    assert left[0] == docs[0][1] and left[8] == docs[8][1] and len(left[3]) < len(docs[3][1]) / 2
    assert repeated_chunks(frame(spark, [])).count() == 0


def test_short_passages_are_found_between_any_neighbours(spark):
    pick = random.Random(12)
    line = lambda: " ".join("".join(pick.choice("abcdefghij") for _ in range(5)) for _ in range(12))
    rows, expected = [], set()
    for i in range(120):  # each passage stands in two documents, between lines of their own
        passage = [line() for _ in range(3 + i % 4)]
        before = [pick.randint(0, 5), pick.randint(0, 5)]
        for j in (0, 1):
            text = [line() for _ in range(before[j])] + passage + [line() for _ in range(pick.randint(0, 5))]
            rows.append((2 * i + j, "\n".join(text), *[None] * 6))
        expected.add((2 * i + 1, before[1], len(passage), 2 * i, before[0]))
    assert {tuple(r) for r in repeated_chunks(frame(spark, rows)).collect()} == expected


def test_repeats_among_odd_rows(spark):
    rows = corpus(12)
    long = "\n".join(f"line {i} of a very long text" for i in range(30_000))
    rows += [(700, long, *[None] * 6), (701, "first\n" + long, *[None] * 6), rows[3]]
    clashing = frame(spark, rows).withColumns({"gone": F.lit(1), "_of": F.lit("kept"), "digest": F.lit(None)})
    found = [tuple(r) for r in repeated_chunks(clashing).collect() if r.doc_id >= 700]
    assert found == [(701, 1, 30_000, 700, 0)]
    left = without_repeated_chunks(clashing)
    assert left.columns == clashing.columns and left.count() == len(rows)
    assert left.where("doc_id = 701").first().text == "first" and left.where("_of = 'kept' AND gone = 1").count() == len(rows)


def test_a_few_repeated_words_are_no_passage(spark):
    docs = frame(spark, [(i, "Read more\nhere.", *[None] * 6) for i in range(3)])
    assert repeated_chunks(docs).isEmpty()
    assert {tuple(r) for r in repeated_chunks(docs, min_words=3).collect()} == {(1, 0, 2, 0, 0), (2, 0, 2, 0, 0)}


def test_tool_calls_are_ordered_checked_and_canonical(spark):
    call = lambda id, name, args: '{"tool_calls":[{"id":"%s","name":"%s","arguments":%s}]}' % (id, name, args)
    chat = [  # a made-up chat: b uses a's result, which arrives late; c and d wait for each other
        (1, 0, "user", "hi"), (1, 1, "assistant", call("b", "add", '{"y":{"$result":"a"},"x": 1}')),
        (1, 2, "assistant", call("a", "add", '{"y":2,"x":1}')), (1, 4, "tool", '{"tool_call_id":"a","content":"3"}'),
        (1, 5, "assistant", call("c", "add", '{"x":{"$result":"d"},"y":1}')),
        (1, 5, "assistant", call("d", "add", '{"x":{"$result":"c"},"y":1}')),
        (1, 6, "assistant", call("e", "add", '{"x":"one","z":1}')), (1, 7, "assistant", call("f", "none", "{}")),
        (1, 8, "tool", '{"tool_call_id":"lost","content":"?"}'), (1, 9, "assistant", "{broken"), (None, None, None, None)]
    tools = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "integer", True)],
                                  "name string, parameter string, type string, required boolean")
    got = format_tool_chats(spark.createDataFrame(chat, "conv_id int, turn int, role string, text string"), tools)
    rows = sorted(got.where("conv_id = 1").collect(), key=lambda r: tuple(r)[:5])
    assert got.count() == len(chat)
    order = [r.call_id for r in rows if r.call_id in ("a", "b")]
    assert order == ["a", "a", "b"]
    errors = {r.call_id: r.errors for r in rows if r.kind != "message"}
    assert errors["b"] == [] and errors["c"] == errors["d"] == ["uses a result that never comes"]
    assert errors["e"] == ["missing y", "type of x", "unknown z"] and errors["f"] == ["unknown tool"]
    assert errors["lost"] == ["no such call"]
    assert re.search(r'"arguments":\{"x":1,"y":2\}', next(r.line for r in rows if r.call_id == "a" and r.kind == "call"))


def test_each_call_without_an_id_says_so(spark):
    call = '{"tool_calls":[{"name":"add","arguments":{"x":1}},{"id":"","name":"add","arguments":{"x":1}}]}'
    chat = [(1, 0, "assistant", call), (1, 1, "assistant", call),  # made-up turns
            (1, 2, "tool", '{"tool_call_id":"","content":"2"}')]
    tools = spark.createDataFrame([("add", "x", "integer", True)], "name string, parameter string, type string, required boolean")
    rows = format_tool_chats(spark.createDataFrame(chat, "conv_id int, turn int, role string, text string"), tools).collect()
    assert [(r.place, r.linked, r.errors) for r in sorted(rows, key=lambda r: r.turn) if r.kind == "call"] == [
        (turn, False, ["no id"]) for turn in (0, 0, 1, 1)]
    assert [r.errors for r in rows if r.kind == "result"] == [["no such call"]]
