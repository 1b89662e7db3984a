import pytest


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: nulls, empty and long texts, ties, repeated rows, clashing column names."""
    rows = [(1, "one two three\n" * 3, "en", "a", 7), (1, "one two three\n" * 3, "en", "a", 7), (2, None, "en", None, 7),
            (3, "", None, "a", None), (4, " \t\n", "en", "b", 1), (None, "no id here", "en", "b", 1),
            (5, "é" * 70_000, "fr", "b", 1), (6, " ".join(f"w{k}" for k in range(30_000)), "en", "c", 2),
            (7, "same text of two rows", "en", "c", 2), (8, "same text of two rows", "en", "c", 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n long")
