from collections import Counter, defaultdict

import pytest

from kestrel.llm.source_mixing import mix, repetitions

SCHEMA = "doc_id bigint, text string, source string"


def expected_targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Targets found by sharing out the words again and again."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = share * sum(sizes.values()), {}
    while len(full) < len(order):
        left, shares = total - sum(full.values()), sum(w for s, w in weight.items() if s not in full)
        above = {s: most * sizes[s] for s in order if s not in full and left * weight[s] / shares > most * sizes[s]}
        if not above:
            return full | {s: left * weight[s] / shares for s in order if s not in full}
        full |= above
    return full


def test_targets_and_words_taken(documents):
    # Made-up sources: one large, some with few or long documents, one null, one without words.
    rows, n = [], 0
    for source, count, length in [("big", 4000, 30), ("Few", 3, 50), ("é", 300, 20), ("a", 500, 60), ("long", 40, 10), (None, 200, 40), ("blank", 3, 0)]:
        for i in range(count):
            n += 1
            rows.append((n, " \t".join(["w"] * (length + i % 7 if length else 0)) or [None, " \n"][i % 2], source))
    rows.append((n + 1, "w " * 3000, "long"))
    docs = documents(rows, SCHEMA)
    out = repetitions(docs).collect()
    assert len(out) == len(rows)
    sources, sizes, taken, targets = {r[0]: r[2] for r in rows}, Counter(), Counter(), defaultdict(set)
    for r in out:
        source = sources[r["doc_id"]]
        sizes[source] += r["size"]
        taken[source] += r["copies"] * r["size"]
        targets[source].add((r["source_size"], r["target"]))
        assert 0 <= r["copies"] <= 2
    expected = expected_targets(sizes)
    for source, size in sizes.items():
        [found] = targets[source]
        assert found == (size, pytest.approx(expected[source]))
        # The words taken miss the target by half a document at most, or half a step of a large source.
        longest = max(r["size"] for r in out if sources[r["doc_id"]] == source)
        assert abs(taken[source] - expected[source]) <= longest / 2 + size / 1000
    assert sorted(map(tuple, repetitions(docs.repartition(7)).collect())) == sorted(map(tuple, out))


def test_mixed_rows_keep_their_columns(documents):
    rows = [(i, "a b c", f"s{i % 3}", i, None) for i in range(60)]
    docs = documents(rows, SCHEMA + ", _source int, `_row.x` string")
    copies = {r["doc_id"]: r["copies"] for r in repetitions(docs).collect()}
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    found = Counter(map(tuple, mixed.collect()))
    assert found == Counter({row: copies[row[0]] for row in rows if copies[row[0]]})


def test_no_documents_or_no_words(documents):
    assert repetitions(documents([], SCHEMA)).count() == 0
    assert [tuple(r) for r in repetitions(documents([(1, None, None)], SCHEMA)).collect()] == [(1, 0, 0, 0.0, 0)]
