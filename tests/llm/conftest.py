"""Small tables, made up for these tests, that every operator must cope with."""

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
COMMON = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree near the river bank"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls, empty and very long texts, ties and repeated rows."""
    texts = [None, "", " \n\t ", COMMON, COMMON, COMMON + " tonight", "é́ ß 日本語 <|endoftext|> 'tis", "word " * 30_000, "12 34 !!", COMMON.upper()]
    rows = [(k, text, None if k % 3 == 0 else "en", "src", len(text or "")) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
