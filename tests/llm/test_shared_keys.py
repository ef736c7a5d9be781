import numpy as np

from kestrel.llm.shared_keys import marked, shared_keys
from kestrel.llm.text import mix, raw_texts


def test_shared_keys_are_found_a_slice_of_texts_at_a_time(spark):
    docs = spark.range(2500).selectExpr("id doc_id", "string(id) text").coalesce(1)

    def find():
        def keys(part):
            # All keys of a slice are in memory at once, so it has to be small.
            assert part.num_rows <= 1000
            return [(key, mix(np.array([key, key % 2000 + 10_000], np.uint64))) for key in part.column(0).to_pylist()]
        return keys

    marks = shared_keys(raw_texts(docs), find)
    several = marked(marks, mix(np.arange(10_000, 12_000, dtype=np.uint64)))
    assert several[:500].all() and several[500:].sum() < 5
