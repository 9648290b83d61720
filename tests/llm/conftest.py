import pytest

#: Rows made up for the tests: repeated rows, one id with two texts, null and empty texts, a null id, a long word.
ODD = [(1, "the cat sat on the mat and looked at the moon tonight", "en"), (1, "the cat sat on the mat and looked at the moon tonight", "en"),
       (2, "the cat sat on the mat and looked at the moon tonight", None), (3, None, "en"), (4, "", "fr"), (5, "  \n ", "fr"),
       (6, "a" * 30_000, "de"), (6, "another text under the same id", "de"), (None, "a text without an id", "es"), (7, "Ünïcödé 🎉 " * 50, "fr")]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, g, 0.5, True, 9) for i, t, g in ODD],
                                 "doc_id bigint, text string, lang string, score double, kept boolean, key bigint").cache()


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
