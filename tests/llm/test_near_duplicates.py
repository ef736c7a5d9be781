import numpy as np
from kestrel.llm.similar_vectors import similar_vectors


def _edited(text: str, *places: int) -> str:
    words = text.split()
    for at in places:
        words[at] = f"edit{at}"
    return " ".join(words)


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def _components(rows):
    """Brute force over all pairs."""
    sets, label = [_shingles(t) for _, t in rows], [k for k, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and label[j] < label[i] and 100 * len(a & b) >= 75 * len(a | b):
                    label[i], changed = label[j], True
    return {k: (len(s), c) for (k, _), s, c in zip(rows, sets, label)}


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 20))
    rows = [(i, (centres[i % 6] + rng.normal(size=20) * 0.09).tolist(), i % 2) for i in range(120)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], 1), (202, None, 0), (203, [0.0] * 20, 0), (204, [float("nan")] * 20, 0),
             (205, rows[0][1], None), (206, [None] * 20, 0), (207, [1.0, 2.0], 0), (208, [2.0, 4.0], 0)]
    docs = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    usable = [(k, np.array(v, np.float32).astype(float), lab) for k, v, lab in rows if v and lab is not None and None not in v and np.isfinite(v).all() and any(v)]
    linked = {k: {j for j, w, other in usable if j != k and other == lab and len(w) == len(v) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98} for k, v, lab in usable}
    for block in (4_000, 7):
        found = {r.vec_id: r for r in similar_vectors(docs, block=block).collect()}
        assert {k: r.n_links for k, r in found.items()} == {k: len(linked.get(k, ())) for k, _, _ in rows}
        for k, r in found.items():
            reached, new = set(), {k}
            while new:
                reached |= new
                new = set().union(*(linked.get(x, set()) for x in new)) - reached
            assert (r.component_id, r.kept) == (min(reached), k == min(reached))
