"""Training samples are bounded per label and do not depend on how the rows are sliced."""

from pyspark.sql import functions as F

from taxlens.llm.sampling import per_class


def test_sample_is_the_same_for_any_number_of_slices(spark):
    rows = spark.range(500).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 50 == 0, "rare").otherwise("common").alias("label"))
    samples = [sorted(tuple(r) for r in per_class(rows, "label", 20, slices).collect()) for slices in (1, 4, 16)]
    assert samples[0] == samples[1] == samples[2]
    labels = [label for _, label in samples[0]]
    assert (labels.count("rare"), labels.count("common")) == (10, 20)
