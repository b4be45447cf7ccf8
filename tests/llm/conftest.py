import os

import pytest

from tests.conftest import data_dir


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables(request):
    """The small tables, and the same with nulls, repeated rows and repeated keys."""
    return os.path.join(data_dir(), request.param)


@pytest.fixture(scope="session")
def texts(spark):
    """Builds a documents table from (doc_id, text) rows made up by a test."""
    def build(rows):
        return spark.createDataFrame(rows, "doc_id long, text string")
    return build
