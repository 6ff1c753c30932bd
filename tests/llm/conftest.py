import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls, blanks, ties, repeats and columns named like results; all text is made up for the tests."""
    long = " ".join(f"w{i}" for i in range(3000))
    prose = " ".join(f"thing{i % 17} of{i % 5} place{i}" for i in range(60))
    rows = [(1, prose, "en", "a"), (2, prose, "en", "a"), (3, prose + " more", None, None), (4, None, "en", "b"), (5, "", "de", "b"),
            (6, " \t\n ", None, "c"), (7, "one two", "de", "c"), (8, "One TWO", "de", "c"), (9, long, "en", "a"), (9, long, "en", "a"),
            (10, "x" * 70_000, "en", None), (None, prose, "en", "a"), (11, "12345 !!", None, "b")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    return df.withColumns({name: F.lit("kept") for name in ("score", "n", "items", "size", "key", "spans")})
