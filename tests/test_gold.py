"""Gold tables by name."""

import tempfile

import pytest
from pyspark.sql import types as T
from matchday.sources.catalog import TableChanged, create_schema, name_table


def test_a_named_table_takes_on_columns_but_never_loses_any(spark):
    folder = tempfile.mkdtemp(prefix="named-")
    create_schema(spark, "named_test", f"{folder}/schema")
    spark.range(3).write.parquet(f"{folder}/v1")
    spark.range(2).selectExpr("id", "'it''s new' AS note").write.parquet(f"{folder}/v2")
    number = T.StructField("id", T.LongType(), True, {"comment": "A number."})
    note = T.StructField("note", T.StringType(), True, {"comment": "The reader's note."})
    name_table(spark, "named_test", "numbers", f"{folder}/v1", T.StructType([number]), "Numbers.")
    name_table(spark, "named_test", "numbers", f"{folder}/v2", T.StructType([number, note]), "Numbers.")
    assert {tuple(r) for r in spark.table("named_test.numbers").collect()} == {(0, "it's new"), (1, "it's new")}
    assert spark.catalog.listColumns("named_test.numbers")[1].description == "The reader's note."
    with pytest.raises(TableChanged):
        name_table(spark, "named_test", "numbers", f"{folder}/v1", T.StructType([number]), "Numbers.")
    assert spark.table("named_test.numbers").count() == 2
