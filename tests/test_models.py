"""Learned models: segments, recommendations and the forecast."""

import datetime as dt

import numpy as np

from tillroll.plans.customers import run_customer_rfm, run_customer_segments_kmeans
from tests.support import data_dir


def test_segments_cover_every_customer(spark):
    folder = data_dir("sf0.01")
    seg = run_customer_segments_kmeans(spark, folder)
    rfm_ids = {r.CustomerID for r in run_customer_rfm(spark, folder).collect()}
    rows = seg.collect()
    assert {r.CustomerID for r in rows} == rfm_ids and len(rows) == len(rfm_ids)
    assert {r.segment for r in rows} <= {0, 1, 2, 3}
    assert not seg.inputFiles()  # the order lines were read before, once for all steps
