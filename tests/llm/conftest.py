import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

DOC = "doc_id bigint, text string"


@pytest.fixture
def documents(spark):
    """Build a documents frame from (doc_id, text) pairs, split over several partitions."""
    def build(rows, schema=DOC):
        return spark.createDataFrame(rows, schema).repartition(3)

    return build
