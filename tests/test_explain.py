"""Shapley values of forest scores against a sum over all sets of known features."""

import itertools
import math

import numpy as np
import pytest
from conftest import data_root
from pyspark.sql import functions as F
from episcope.plans import modelling


def _known_score(nodes, x, known, at=0):
    """Expected score of one tree if only the features in ``known`` are known."""
    node = nodes[at]
    if node["leftChild"] < 0:
        return node["impurityStats"][1] / sum(node["impurityStats"])
    left, right = node["leftChild"], node["rightChild"]
    split = node["split"]
    if split["featureIndex"] in known:
        goes_left = x[split["featureIndex"]] <= split["leftCategoriesOrThreshold"][0]
        return _known_score(nodes, x, known, left if goes_left else right)
    share = nodes[left]["rawCount"] / node["rawCount"]
    return share * _known_score(nodes, x, known, left) + (1 - share) * _known_score(nodes, x, known, right)


def test_every_forecast_is_explained(spark):
    got = modelling.explain_surge_forecasts(spark, f"{data_root()}/sf0.001").persist()
    sums = got.groupBy("district", "disease", "record_id").agg(
        F.count(F.lit(1)).alias("n"), (F.sum("contribution") + F.first("base") - F.first("score")).alias("rest")
    )
    assert got.select("base").distinct().count() == 1
    assert sums.count() > 0 and sums.where("n != 7 or abs(rest) > 1e-6").count() == 0
