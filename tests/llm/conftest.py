import pytest

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars int, "
    "id string, row int, score string, anchor int, first int, component int, copies int, band int, next int"
)


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, with columns whose names the operators use for their own."""

    def make(texts, ids=None, langs=None, sources=None):
        rows = [
            (ids[i] if ids else i, t, langs[i] if langs else None, sources[i] if sources else None, *[None] * 10)
            for i, t in enumerate(texts)
        ]
        return spark.createDataFrame(rows, SCHEMA)

    return make
