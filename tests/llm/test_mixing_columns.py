"""The number of a copy replaces a column of the same name."""

from pyspark.sql import functions as F

from playerpulse.llm.mixing import mix


def test_a_column_named_like_the_copy_number_is_replaced(documents):
    docs = documents([(i, f"text {i}") for i in range(30)] + [(None, None), (3, "text 3")]).withColumn("Copy", F.lit("old"))
    mixed = mix(docs, epochs=3.0, copy_column="copy")
    assert mixed.columns == [*docs.columns[:-1], "copy"]
    assert {type(row["copy"]) for row in mixed.collect()} == {int}
    assert mix(docs).columns == docs.columns
