import re
from collections import Counter

import numpy as np

from kestrel.llm import phrase_mining
from kestrel.llm.phrase_mining import combine, pack, permute, restore, top_phrases, unpack

SCHEMA = "text string, lang string"


def brute_force(rows, least, k):
    """The same phrases from plain counters."""
    counts, out = {}, []
    for text, lang in rows:
        own = counts.setdefault("und" if lang is None else lang, Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            own.update({(): len(words)})
            own.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    for lang, own in counts.items():
        phrases = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        covered = {p[i:i + n]: 0 for p in phrases for n in range(2, len(p)) for i in range(len(p) - n + 1)}
        for p, a in phrases.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    covered[p[i:i + n]] = max(covered[p[i:i + n]], a)
        found = []
        for p, a in phrases.items():
            if 100 * covered.get(p, -1) < 80 * a:
                score, _, left, right = min((2_000_000 * a // (own[p[:c]] + own[p[c:]]), c, own[p[:c]], own[p[c:]]) for c in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, own[()], -score) for i, (score, a, p, left, right) in enumerate(sorted(found)[:k])]
    return sorted(out)


def made_up(seed, n=700):
    """Texts from a small made-up vocabulary, with odd white space, marks and languages."""
    rng = np.random.default_rng(seed)
    words = np.array(["The", "the", "THE", "of", "é", "É", "x\x00", "don't", "kalo", "mir", "zu", "(a)", "-", "\xa0b"])
    gaps = np.array([" ", "  ", "\t", ". ", ",", "\n", " ; ", "\r\n", "!?"])
    texts = []
    for _ in range(n):
        k = rng.integers(0, 40)
        own, parts = rng.choice(words, k, p=np.arange(14, 0, -1) / 105), rng.choice(gaps, k, p=[0.6, 0.1, 0.1, *[0.2 / 6] * 6])
        texts.append("".join(w + g for w, g in zip(own, parts)))
    return list(zip(texts, rng.choice(np.array(["en", "de", "x y", "", None, "und"], object), n).tolist())) + [(None, "en"), ("", None), ("alone", "only"), (None, "nothing")]


def test_phrases_equal_brute_force(spark, monkeypatch):
    rows = made_up(1)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    expected = brute_force(rows, 30, 2000)
    assert len(expected) >= 100 and max(len(r[2].split(" ")) for r in expected) == 4
    assert sorted(map(tuple, top_phrases(docs).collect())) == expected
    # Many flushes and ranges give the same totals, and ties at the end of the list are cut by phrase.
    monkeypatch.setattr(phrase_mining, "BYTES_PER_RANGE", 3_000)
    assert sorted(map(tuple, top_phrases(docs, least=5, k=7).collect())) == brute_force(rows, 5, 7)


def test_no_texts_and_no_frequent_phrases(spark):
    assert top_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
    assert top_phrases(spark.createDataFrame([("a b", "en"), (None, None)], SCHEMA)).count() == 0


def test_filters_lose_nothing():
    rng = np.random.default_rng(3)
    for size in (1, 2, 4):
        ids = [rng.integers(0, 2**64, 5000, np.uint64) % np.uint64(2 ** (8 * i + 8)) for i in range(size)]
        assert all((a == b).all() for a, b in zip(restore(permute(ids)), ids))
        counts = rng.choice([1, 2, 254, 255, 256, 10**12], 5000)
        phrases, totals = combine(permute(ids), counts)
        expected = Counter()
        for key, n in zip(zip(*(i.tolist() for i in ids)), counts.tolist()):
            expected[key] += n
        back, again = unpack(size, *pack(phrases, totals))
        assert dict(zip(zip(*(i.tolist() for i in restore(back))), again.tolist())) == expected


def test_phrases_that_share_a_value_stay_apart():
    values = np.array([7, 7, 7, 7, 3], np.uint64)
    later = np.array([1, 2, 1, 2, 9], np.uint64)
    phrases, counts = combine([values, later], np.ones(5, np.int64))
    assert [p.tolist() for p in phrases] == [[3, 7, 7], [9, 1, 2]] and counts.tolist() == [1, 2, 2]
