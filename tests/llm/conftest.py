import hashlib
import random

import pytest


@pytest.fixture
def rnd():
    return random.Random(7)


@pytest.fixture
def table(spark):
    """Build a documents table of (doc_id, text) rows over several partitions, with unrelated columns."""

    def build(rows, key="doc_id", parts=3):
        # the extra columns are made up: they carry names that operators use themselves
        rows = [(k, t, "x", 1, None) for k, t in rows]
        schema = f"{key} long, text string, items string, n_words int, row string"
        return spark.createDataFrame(rows, schema).repartition(parts)

    return build


@pytest.fixture
def sha():
    return lambda text: hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()
