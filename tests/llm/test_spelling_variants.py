import random
import re
from collections import Counter

import pytest

from eodlens.llm import spelling_variants as spelling
from odd_rows import corpus, frame


def near(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(texts):
    """The expected rows, from comparing every two words."""
    lower = lambda word: re.sub("[A-Z]", lambda m: m[0].lower(), word)
    counts = Counter(lower(word) for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    others = {a: [b for b in counts if near(a, b)] for a in counts}
    forms = {}
    for a, close in others.items():
        best = min(close, key=lambda b: (-counts[b], b), default=None)
        if best and counts[best] >= 2 * counts[a]:
            forms[a] = best
    for word in counts:
        root = word
        while root in forms:
            root = forms[root]
        yield word, forms.get(word), root, counts[word], len(others[word]), counts.get(forms.get(word))


@pytest.mark.parametrize("group_words", [20_000, 8])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, group_words):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group_words)
    pick = random.Random(group_words)
    vocabulary = ["".join(pick.choice("aabcé") for _ in range(pick.randint(4, 8))) for _ in range(150)]
    # made-up words and misspellings
    vocabulary += ["Ünder", "under", "aaaaa", "aaaaaa", "aaaaaaa"]
    texts = [f"{word}, " * pick.choice([2, 3, 4, 9, 30]) for word in vocabulary]
    texts += ["colour " * 100, "color " * 50, "colorr " * 25, "coloorr " * 12, "x" * 3000 + "-" + "x" * 3001] * 3
    rows = corpus(12) + [(1000 + i, text, *[None] * 6) for i, text in enumerate(texts)]
    got = {tuple(row) for row in spelling.spelling_variants(frame(spark, rows)).collect()}
    assert got == set(variants([row[1] for row in rows]))
    assert ("coloorr", "colorr", "colour") in {row[:3] for row in got}


def test_no_words_give_no_rows(spark):
    assert spelling.spelling_variants(frame(spark, [])).count() == 0
    assert spelling.spelling_variants(frame(spark, [(1, None, *[None] * 6), (2, "few Words", *[None] * 6)])).count() == 0
