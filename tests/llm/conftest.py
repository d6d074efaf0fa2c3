import pytest
from pyspark.sql import functions as F

from ordermart.llm.text import tuned

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept string, row string, d1 string, node string"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table, with extra columns whose names operators might use themselves."""
    def make(rows):
        tuned(spark)
        rows = [(i, text, "en", source, len(text or ""), "x", "x", "x", "x") for i, text, source in rows]
        return spark.createDataFrame(rows, COLUMNS).repartition(3, F.col("doc_id"))

    return make
