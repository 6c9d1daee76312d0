import re
from collections import Counter

from eodlens.llm.quality_outliers import cutoff, quality_verdicts
from odd_rows import corpus, frame


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + j for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered), failed)


def test_counts_equal_plain_python(spark):
    rows = corpus()
    got = quality_verdicts(frame(spark, rows)).collect()
    order = lambda r: (str(r[0]), r[1])
    assert sorted([tuple(r)[:7] for r in got], key=order) == sorted([(r[0], *brute(r[1])) for r in rows], key=order)
    assert not any(r.kept for r in got if r.base_failed)


def test_junk_goes_and_clean_text_stays(spark):
    clean = [r for r in corpus(400) if r[1] and len(r[1].split()) in range(85, 95)]
    junk = [(5000 + i, " ".join(w + "%%%" for w in r[1].split()), *r[2:]) for i, r in enumerate(clean[::5])]
    kept = {r.doc_id: r.kept for r in quality_verdicts(frame(spark, clean + junk)).collect()}
    assert all(kept[r[0]] for r in clean) and not any(kept[r[0]] for r in junk)


def test_no_rows_and_no_usable_rows(spark):
    assert quality_verdicts(frame(spark, [])).count() == 0
    assert [r.kept for r in quality_verdicts(frame(spark, [(1, "short", *[None] * 6)])).collect()] == [False]


def test_cutoff():
    assert abs(cutoff(0.05) - 9.4877) < 1e-3  # chi-squared table, four degrees of freedom
