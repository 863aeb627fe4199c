import pytest

#: Rows that break careless code: nulls, no words, repeats, ties and long texts. Made up for the tests.
ODD_TEXTS = [None, "", " \n\t ", "one", "one", "a b c d e f g", "a b c d e f g", "A  b\nc d\r\ne f g",
             "x" * 30_000, "é🙂 ß " * 400, "word " * 5000, "1.2.3.4 a@b.com", "\x00 \x1f end"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, text, None if i % 3 else "en", None if i % 4 else "web", "extra") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, class_id string")


@pytest.fixture(scope="session")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def documents(spark, small):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
