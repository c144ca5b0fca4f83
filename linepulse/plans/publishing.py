"""Publish encoded training data with the lookup tables that training and scoring share."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.models.design import line_list
from linepulse.operators import feature_table, prepare
from linepulse.operators import master_data as md
from linepulse.plans.features import FeatureJobs
from linepulse.plans.master_data import packaging_table
from linepulse.session import cut_lineage, fresh_dir
from linepulse.sources.snapshots import write_snapshot


def publish_training_data(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Encoded and scaled features of every training order, saved with their lookup tables under one stamp.

    ``store`` (by default a new folder in the shared folder) gets the tables ``encoded_features``,
    ``normalized_features``, ``product_reference``, ``product_encoding`` and ``line_encoding``.
    """
    jobs = FeatureJobs(spark, root)
    t = jobs.t
    sheets = [md.box_formats(t.box_sheet), md.leaflet_formats(t.leaflet_sheet), md.tube_formats(t.tube_sheet)]
    rows = feature_table.with_product_data(jobs.training, sheets, t.setup_attr)
    codes = prepare.value_codes(rows, feature_table.CATEGORIES)
    features = cut_lineage(feature_table.encoded_features(rows, codes, line_list(jobs.training)))
    write_snapshot({
        "encoded_features": features.select("row_id", "feature", "value"),
        "normalized_features": features.select("row_id", "feature", F.col("normalized").alias("value")),
        "product_reference": md.product_reference(t.mda_operation, packaging_table(t), t.setup_attr),
        "product_encoding": codes,
        "line_encoding": prepare.value_codes(jobs.training, ["line"]),
    }, store or fresh_dir(spark, "training-data"), datetime.datetime.now())
    return features
