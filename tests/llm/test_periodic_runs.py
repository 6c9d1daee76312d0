import hashlib
import random
import re

import numpy as np

from eodlens.llm.periodic_runs import find_runs, periodic_runs, run_summary
from odd_rows import corpus, frame

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_by_definition(words):
    """Every stretch with period p that can't be extended, if no smaller period fits."""
    n, found = len(words), []
    for p in range(1, n // 4 + 1):
        first = 0
        while first + p < n:
            end = first
            while end + p < n and words[end] == words[end + p]:
                end += 1
            part = words[first:end + p]
            if end > first and len(part) >= max(6, 4 * p) and not any(part[q:] == part[:-q] for q in range(1, p)):
                found.append((first, len(part), p))
            first = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def looping(pick, n):
    words = []
    while len(words) < n:
        words += [pick.choice("abcde"[:pick.choice([2, 3, 5])]) for _ in range(pick.randint(1, 5))] * pick.randint(1, 7)
        del words[len(words) - pick.randint(0, 1):]
    return words


def test_runs_of_random_sequences():
    pick = random.Random(3)
    for _ in range(1500):
        words = looping(pick, pick.randint(0, 60))
        assert find_runs(np.array([ord(w) for w in words], np.uint64)) == runs_by_definition(words), words


def test_runs_and_remaining_words_of_documents(spark):
    pick = random.Random(8)
    rows = corpus(20)[:-5] + [(500 + i, " ".join(looping(pick, 80)), *[None] * 6) for i in range(40)]
    rows += [(600, "again " * 20000, *[None] * 6), (601, "x y\nx\ty  x y x y", *[None] * 6), rows[-1], (None, "a " * 7, *[None] * 6)]
    got = sorted((r.doc_id or -1, r.n_words, [tuple(x) for x in r.runs], r.text)
                 for r in periodic_runs(frame(spark, rows)).collect())
    expected = []
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        runs = [(0, 20000, 1)] if doc_id == 600 else runs_by_definition(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((doc_id or -1, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert got == sorted(expected)
    assert periodic_runs(frame(spark, [])).count() == 0


def test_summary_names_the_most_repetitive_run(spark):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = [(1, "q " + "a b " * 4 + "c " * 6 + "d " * 6, *[None] * 6), (2, None, *[None] * 6)]
    got = {r[0]: tuple(r)[1:] for r in run_summary(frame(spark, rows)).collect()}
    assert got[1] == (3, 9, 6, 1, 6000, digest("1,8,2\n9,6,1\n15,6,1\n"), digest("q a b c d"))
    assert got[2] == (0, None, None, None, None, digest(""), digest(""))
