import hashlib

import numpy as np

from kestrel.llm import periodic_runs
from kestrel.llm.periodic_runs import Catchers, Run, find_runs


def brute_force(words):
    """Every maximal stretch of each period, kept if no smaller period spans it."""
    found, n = {}, len(words)
    for period in range(1, n // 3 + 1):
        start = 0
        for at in range(period, n + 1):
            if at == n or words[at] != words[at - period]:
                if at - start >= max(24, 3 * period):
                    found.setdefault((start, at), period)
                start = at - period + 1
    return sorted((Run(s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r.start, r.period))


def made_up(seed):
    """Words of a small alphabet with loops of random periods and a few changed words."""
    rng = np.random.default_rng(seed)
    words = rng.integers(0, rng.choice([2, 3, 50]), rng.integers(1, 400))
    for _ in range(rng.integers(0, 4)):
        at, period, length = rng.integers(0, len(words)), rng.integers(1, 60), rng.integers(1, 300)
        loop = np.resize(words[at:at + period], length)
        words = np.concatenate([words[:at], loop, words[at:]])
    words[rng.integers(0, len(words), rng.integers(0, 3))] = 99
    return words.astype(np.uint64)


def test_runs_equal_brute_force_however_the_text_arrives():
    found = 0
    for seed in range(400):
        words = made_up(seed)
        expected = brute_force(words.tolist())
        assert find_runs(words) == expected, seed
        parts = Catchers()
        for part in np.array_split(words, 1 + seed % 17) if seed % 5 else np.split(words, len(words)):
            parts.append(part)
        assert parts.runs() == expected, seed
        found += len(expected)
    assert found > 300


def test_a_very_long_loop_is_one_run():
    words = np.resize(np.arange(3, dtype=np.uint64), 600_000)
    assert find_runs(words) == [Run(0, 600_000, 3)]


def test_documents_lose_all_but_the_first_period(documents):
    loop = "please try again later " * 10
    rows = [(1, f"start {loop}end"), (2, "no loop here"), (3, None), (4, " \t\n"), (1, f"start {loop}end"), (None, loop)]
    out = [r.asDict() for r in periodic_runs.collapse_runs(documents(rows)).collect()]
    by_id = {r["doc_id"]: r for r in out}
    assert len(out) == 6 and [by_id[i]["n_runs"] for i in (1, 2, 3, 4, None)] == [1, 0, 0, 0, 1]
    best = by_id[1]
    assert (best["start"], best["length"], best["period"], best["exponent_milli"]) == (1, 40, 4, 10_000)
    assert best["text"] == "start please try again later end"
    assert best["runs_sha256"] == hashlib.sha256(b"1,40,4\n").hexdigest()
    assert by_id[3]["start"] is None and by_id[3]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()
    assert periodic_runs.collapse_runs(documents([])).count() == 0
