import re

import numpy as np

from eodlens.llm import near_duplicates as nd
from odd_rows import corpus, frame


def shingle_set(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    """Component of each doc_id by comparing every pair."""
    sets = {r[0]: shingle_set(r[1]) for r in rows if r[0] is not None}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), g, i == g) for i, g in group.items()}


def test_groups_equal_all_pairs(spark, monkeypatch):
    rows = corpus()
    want = expected(rows)
    for block in (1000, 3):  # one block for each group, and several
        monkeypatch.setattr(nd, "BUCKET_BLOCK", block)
        monkeypatch.setattr(nd, "CLUSTER_BLOCK", block)
        got = nd.near_duplicate_groups(frame(spark, rows)).collect()
        assert len(got) == len(rows)
        assert {r[0]: tuple(r[1:]) for r in got if r[0] is not None} == want
        assert [tuple(r[2:]) for r in got if r[0] is None] == [(None, True)] * 2
    assert sum(not kept for _, _, kept in want.values()) > 10


def test_no_rows(spark):
    assert nd.near_duplicate_groups(frame(spark, [])).count() == 0


def test_equal_registers_follow_similarity():
    values = np.random.default_rng(3).integers(0, 1 << 63, 4000, dtype=np.uint64) * np.uint64(2)
    for shared in (500, 1500, 2700):
        a, b = values[:3000], np.concatenate([values[:shared], values[3000:3000 + 3000 - shared][:1000]])
        truth = shared / (3000 + len(b) - shared)
        equal = (nd.registers(a) == nd.registers(b)).mean()
        assert abs(equal - truth) < 0.16
