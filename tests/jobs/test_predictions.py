"""Evaluate the models on staged records, which are held out from training."""

import math
import re
from statistics import mean, median, mode

import pytest

from accessio.jobs.predictions import predict_cost, predict_kingdom
from tests.support.compare import assert_same_rows
from tests.support.one_by_one import ReferenceCollection
from tests.support.rows import read_rows, record, base_record_tables


def parse_positive_cost(text):
    is_decimal = re.fullmatch(r" *[0-9]{1,12}(\.[0-9]{1,6})? *", text or "")
    return float(text) if is_decimal else 0.0


def read_new_staging_rows(data_dir):
    excluded_ids = {
        None,
        *(row["specimen_id"] for row in read_rows(data_dir, "specimen")),
    }
    return [
        r
        for r in read_rows(data_dir, "specimen_staging")
        if r["specimen_id"] not in excluded_ids
    ]


def test_predict_kingdom_beats_majority_class_baseline(spark, larger_dir):
    rows = predict_kingdom(spark, larger_dir).collect()
    described = [
        row for row in read_new_staging_rows(larger_dir) if row["specimen_description"]
    ]
    assert_same_rows(
        [row[:2] for row in rows],
        [(row["specimen_id"], row["kingdom_name"]) for row in described],
    )

    labelled = [row for row in rows if row.kingdom_name is not None]
    train_labels = (
        r["kingdom_name"]
        for r in ReferenceCollection(larger_dir).catalogue()
        if r["specimen_description"]
    )
    majority_class = mode(name for name in train_labels if name is not None)
    errors = sum(row.kingdom_name != row.predicted_kingdom for row in labelled)
    assert errors <= 0.7 * sum(row.kingdom_name != majority_class for row in labelled)


def test_predict_cost_beats_median_baseline(spark, larger_dir):
    rows = predict_cost(spark, larger_dir).collect()
    staged = [
        (row["specimen_id"], row["specimen_cost"])
        for row in read_new_staging_rows(larger_dir)
    ]
    assert_same_rows([row[:2] for row in rows], staged)

    labelled = [
        (cost, row.estimated_cost)
        for row in rows
        if (cost := parse_positive_cost(row[1]))
    ]
    train_costs = (
        parse_positive_cost(row["specimen_cost"])
        for row in read_rows(larger_dir, "specimen")
    )
    median_cost = median(filter(None, train_costs))
    error = mean(abs(math.log(estimate / cost)) for cost, estimate in labelled)
    assert error <= 0.7 * mean(
        abs(math.log(median_cost / cost)) for cost, _ in labelled
    )


def test_models_trained_on_one_example_handle_blank_and_unseen_records(
    spark, collection
):
    staged = [{"specimen_id": 2, "batch_no": 1}, record(3, specimen_description="?!")]
    data_dir = collection(**base_record_tables(), specimen_staging=staged)
    assert_same_rows(predict_kingdom(spark, data_dir), [(3, "Plantae", "Plantae")])
    assert_same_rows(
        predict_cost(spark, data_dir), [(2, None, 10.5), (3, "10.50", 10.5)]
    )


@pytest.mark.parametrize("job", [predict_kingdom, predict_cost])
def test_prediction_raises_without_training_data(spark, collection, job):
    with pytest.raises(ValueError, match="no stored specimen"):
        job(spark, collection(specimen_staging=[record()]))
