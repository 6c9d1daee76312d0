"""Small made-up corpora that the operators' tests share."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, component string, words string, band int"


def corpus(n: int = 60, seed: int = 5) -> list[tuple]:
    """Random texts with near copies, repeats, odd white space, nulls and one very long text."""
    pick = random.Random(seed)
    words = [a + b for a in "the of ge ché in ü ing 日本 x".split() for b in "an ro st en é".split()]
    texts = [" ".join(pick.choice(words) for _ in range(pick.choice([3, 40, 90]))) for _ in range(n)]
    for i in range(0, n, 3):
        near = texts[i].split(" ")
        near[pick.randrange(len(near))] = "changed"
        texts += [" ".join(near), texts[i].upper() if i % 2 else texts[i]]
    texts += [None, "", " \n\t ", "one", "One two", "a\n\na  b\r\na\n", "\x1f　 wide space line",
              "x # y * $$ | <tag>\nx # y * $$ | <tag>\n", "<|endoftext|> end", " lead\n  two  blanks \n trail ",
              "it's we'll 12345 6.7 ﬁ 👩‍👩‍👧 ▁bar", " ".join(pick.choice(words) for _ in range(30000)), "w" * 100_000]
    langs = ["en", "de", None]
    rows = [(i, t, langs[i % 3], f"s{i % 2}", None, "clash", None, i) for i, t in enumerate(texts)]
    return rows + [rows[2], (None, "a row without id", None, None, None, None, None, None),
                   (None, None, None, None, None, None, None, None)]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
