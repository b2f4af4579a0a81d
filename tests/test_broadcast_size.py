import pytest
from pyspark.sql.functions import col, expr, lit, repeat, when

from platebook.operators.joins import can_broadcast


@pytest.mark.parametrize(
    "holder",
    [
        "text",
        "array(text, null)",
        "array_repeat(id, length(text))",
        "named_struct('a.b', text)",
        "map(id, text)",
        "array(named_struct('parts', array(cast(text AS binary))))",
    ],
)
def test_few_rows_with_large_values_are_not_broadcast(
    spark, without_broadcasts, holder
):
    def build_df(text_length: int):
        texts_df = spark.range(3).withColumn("text", repeat(lit("x"), text_length))
        return texts_df.select(
            "id", when(col("id") > 0, expr(holder)).alias("odd`.name")
        )

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    assert can_broadcast(build_df(10))
    assert not can_broadcast(build_df(5000))
