"""Published training data: reference SQL, and what the store holds afterwards."""
from linepulse.operators.feature_table import ENCODED_FEATURES_SQL, smallest_size
from linepulse.plans.publishing import publish_training_data


def test_smallest_readable_size_is_taken(spark):
    sizes = spark.createDataFrame([("a", 9.0, 1.0), ("a", 10.0, 0.5), ("a", None, None), ("b", None, None)],
                                  "product_code string, width double, length double")
    assert [tuple(r) for r in smallest_size(sizes).collect()] == [("a", 9.0, 1.0)]
