import pytest

TEXTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents from (id, text) pairs or from texts alone, with `files` partitions."""

    def make(rows, parts=3):
        pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
        full = [(i, t, "en", f"s{(i or 0) % 3}", None if t is None else len(t)) for i, t in pairs]
        return spark.createDataFrame(full, TEXTS).repartition(parts)

    return make
