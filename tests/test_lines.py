"""Line readers, parsers, defect reports and exporters."""

import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ratecluster.operators import kmeans
from ratecluster.plans import lines as line_jobs
from ratecluster.sources import tables


def lines_df(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_no BIGINT, value STRING")


def test_defect_counts_add_up(spark, sf001):
    total = tables.read_table(spark, sf001, "review_lines").count()
    assert line_jobs.review_line_defects(spark, sf001).agg(F.sum("n_lines")).first()[0] == total
    total = tables.read_table(spark, sf001, "point_lines").count()
    assert line_jobs.point_line_defects(spark, sf001).agg(F.sum("n_lines")).first()[0] == total


@pytest.mark.parametrize("name", ["load_review_lines", "load_clustered_point_lines", "load_point_lines"])
def test_loaders_split_lines_into_accepted_and_rejected(spark, sf001, name):
    quarantine = tempfile.mkdtemp(prefix="quarantine-") + "/q"
    accepted = getattr(line_jobs, name)(spark, sf001, quarantine=quarantine).count()
    rejected = spark.read.parquet(quarantine)
    assert "reason" in rejected.columns
    source = {"load_review_lines": "review_lines", "load_clustered_point_lines": "pickup_lines",
              "load_point_lines": "point_lines"}[name]
    assert accepted + rejected.count() == tables.read_table(spark, sf001, source).count()
