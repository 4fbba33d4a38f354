"""Training jobs reach the quality they promise, and reuse what they saved."""

import datetime as dt

import numpy as np

from postlab.functions.text import tokens
from postlab.operators.ordering import weighted_split
from postlab.plans import publishing
from postlab.sources import tables


def test_nightly_run_fits_once_and_then_reuses_its_model(spark, mid_dir, scratch_dir):
    first = publishing.nightly_run(spark, mid_dir, scratch_dir, n=2000).first().asDict()
    assert first["n_incoming"] == 2000 and first["n_pool"] == tables.tweets(spark, mid_dir).count() - 2000
    assert first["roc_auc"] >= 0.75
    assert not first.pop("model_reused")
    second = publishing.nightly_run(spark, mid_dir, scratch_dir, n=2000).first().asDict()
    assert second.pop("model_reused")
    assert second == first
