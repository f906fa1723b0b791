"""Word statistics when there are more words than usual."""

from pyspark.sql import functions as F

from tradeloom.llm import toxicity


def test_all_telling_terms_are_kept(spark):
    examples = spark.range(40).select((F.col("id") < 10).cast("int").alias("toxic"), F.when(
        F.col("id") < 10, F.transform(F.sequence(F.lit(1), F.lit(4100)), lambda k: F.concat(F.lit("t"), k.cast("string")))).otherwise(F.array(F.lit("calm"))).alias("terms"))
    assert len(toxicity.telling_terms(examples)) == 4100
