import itertools
import math
import os

import numpy as np

from made_up import prose
from kestrel.llm import toxic_spans as toxic


def test_marginals_equal_the_sum_over_all_taggings():
    rng, parameters = np.random.default_rng(1), np.array([1.1, -2.0, -0.7, 0.3])
    for n in (1, 2, 5, 8):
        weights = np.where(rng.random(n) < 0.5, 3 * rng.random(n), 0)
        total, marked = 0.0, np.zeros(n)
        for tags in itertools.product((0, 1), repeat=n):
            energy = sum((parameters[0] * w + parameters[1]) * t for w, t in zip(weights, tags))
            energy += sum(parameters[2] * (a < b) + parameters[3] * (a > b) for a, b in zip(tags, tags[1:]))
            total += math.exp(energy)
            marked += math.exp(energy) * np.array(tags)
        at = np.flatnonzero(weights)
        chains = toxic.Chains.of([(at, weights[at], n)])
        assert np.allclose(toxic.marginals(chains, parameters)[0], (marked / total)[at])
        assert np.isclose(toxic.log_partition(chains, parameters)[0], math.log(total))


def test_held_out_toxic_documents_are_found(spark):
    # Made-up insults stand for toxic words.
    insults, rows, labels = ["grobnik", "zlurf", "vexoid"], [], []
    for i in range(240):
        words, bad = prose(i, 60).split(), i % 4 == 0
        if bad:
            for at in (10, 25, 40):
                words[at] = insults[(i // 4 + at) % 3] + ("," if i % 8 else "")
        rows.append((i, " ".join(words)))
        labels.append((i, int(bad)))
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), (None, "zlurf grobnik vexoid")], "doc_id bigint, text string")
    model = toxic.fit(docs, spark.createDataFrame([*labels[:160], (None, 1), (5, None), (6, 7)], "doc_id bigint, toxic int"))
    found = {r.doc_id: r for r in toxic.score_toxicity(docs, model).collect()}
    assert all(found[i].predicted == label for i, label in labels)
    assert found[900].predicted == found[901].predicted == 0 and 0 <= found[900].score <= 1
    text = rows[164][1]
    assert [text[s.start:s.end].strip(",") in insults for s in found[164].spans] == [True] * 3
    assert {r.doc_id for r in toxic.keep_civil(docs, model).collect()} >= {i for i, bad in labels if not bad} | {900, 901}


def test_a_text_full_of_cues_does_not_pad_the_others():
    rng, parameters = np.random.default_rng(2), np.array([1.1, -4.0, -0.7, 0.3])
    found = [(np.sort(rng.choice(9 * n + 1, n, replace=False)), 3 * rng.random(n), 9 * n + 1) for n in (3, 0, 100_000, 7, 3, *[5] * 995)]
    groups = list(toxic.alike(found))
    assert sorted(i for own in groups for i in own) == list(range(1000))
    assert all(len(own) * max(len(found[i][0]) for i in own) <= 250_000 for own in groups)
    rests, marked = toxic._tagged(found, parameters)
    for i in (0, 1, 3, 4, 999):
        chains = toxic.Chains.of([found[i]])
        shares = toxic.marginals(chains, parameters)
        assert np.allclose(rests[i], toxic.evidence(shares, chains.n_words)[0]) and marked[i].tolist() == found[i][0][shares[0] >= 0.5].tolist()


def test_without_examples_nothing_is_toxic(documents, spark):
    docs = documents([(1, "a b"), (2, None)])
    model = toxic.fit(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert [r.predicted for r in toxic.score_toxicity(docs, model).collect()] == [0, 0]
