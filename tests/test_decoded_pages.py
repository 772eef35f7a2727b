"""Steps that need one predicate do not read the rows of all others."""

from pyspark.sql import functions as F

from mediaflow.sources.decode import materialise


def test_rows_of_other_predicates_are_skipped(spark):
    rows = spark.range(0, 20_000, 1, 1).select(
        "id", F.lit("quad").alias("row_kind"), F.lit("newsfeed").alias("topic"), F.concat(F.lit("p"), F.col("id") % 20).alias("predicate"))
    found = materialise(rows).where("predicate = 'p3'")
    assert sorted(r["id"] for r in found.collect()) == list(range(3, 20_000, 20))
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 1_000 <= scan.metrics().apply("numOutputRows").value() <= 3_000
