"""Test jobs that run sequentially in a shared SparkSession."""

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from farelake.jobs import JOBS


@pytest.mark.parametrize("name", ["tip_likelihood_model", "trip_duration_model"])
def test_model_scores_trips_after_observation_in_same_session(spark, sample_dir, name):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert JOBS[name](spark, sample_dir).toArrow().num_rows > 0
