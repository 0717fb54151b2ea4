import pytest

#: Made-up documents with the odd rows that every operator must take.
ODD = [
    (1, "a b c d e f g", "x"), (2, "a b c d e f g", "x"), (2, "a b c d e f g", "x"), (3, None, None), (4, "", "y"),
    (None, "no id here at all today", "y"), (5, "  \n\t ", None), (6, "word " * 3000, "x"), (7, "z" * 5000, "x"), (8, "Ünï cödé 🙂", "y"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string, source string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
