import random
import re
from collections import Counter

import pytest

from eodlens.llm.repeated_passages import COVER, PERIOD, without_repeated_passages
from odd_rows import corpus, frame


def remaining(rows, width):
    """The expected rows, from a count of every window of every text."""
    texts = [(row[0], re.findall(r"[^\x20\x09-\x0D]+", row[1] or "")) for row in rows]
    starts = lambda words: range(len(words) - width + 1)
    counts = Counter(tuple(words[i:i + width]) for _, words in texts for i in starts(words))
    for doc_id, words in texts:
        gone = {j for i in starts(words) if counts[tuple(words[i:i + width])] > 1 for j in range(i, i + width)}
        yield doc_id or -1, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)


def test_cover_has_every_difference():
    chosen = [i for i in range(PERIOD) if COVER[i]]
    assert {(a - b) % PERIOD for a in chosen for b in chosen} == set(range(PERIOD))


@pytest.mark.parametrize("width", [25, 35])
def test_every_repeated_window_goes(spark, width):
    pick = random.Random(width)
    some = lambda n: [f"w{pick.randrange(10 ** 6)}" for _ in range(n)]
    shared = {n: some(n) for n in (width - 1, width, width + 1, 3 * width)}
    rows = corpus(12)
    for i in range(120):  # passages at all distances from a text's start, some next to each other
        words = some(i % 43) + shared[pick.choice(list(shared))] + some(pick.choice([0, 5])) + shared[width]
        rows.append((1000 + i, " ".join(words), *[None] * 6))
    rows.append((2000, " ".join(some(9) + 2 * (shared[width] + some(1))), *[None] * 6))  # repeats within a text
    rows.append((2001, "la " * (width + 1), *[None] * 6))  # equal windows that overlap
    rows.append((2002, "lo " * width, *[None] * 6))  # one window only
    got = without_repeated_passages(frame(spark, rows), width)
    assert sorted((r.doc_id or -1, r.n_words, r.n_removed, r.text) for r in got.collect()) == sorted(remaining(rows, width))


def test_tables_without_repeats(spark):
    assert without_repeated_passages(frame(spark, [])).count() == 0
    assert [tuple(r) for r in without_repeated_passages(frame(spark, [(1, None, *[None] * 6)])).collect()] == [(1, 0, 0, "")]
    with pytest.raises(ValueError):
        without_repeated_passages(frame(spark, []), 10)
