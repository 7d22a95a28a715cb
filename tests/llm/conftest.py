import pytest

from tests.conftest import spark  # the shared session

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture()
def make_docs(spark):
    """Documents from texts, with ids from 0 and a column that clashes with names used inside."""
    def make(texts, langs=None):
        rows = [(i, t, (langs or {}).get(i), None, None, "own") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENT + ", digest string")
    return make
