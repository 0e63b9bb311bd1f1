import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, struct

from shelfmill.llm import queries
from shelfmill.llm.quality import fit_quality_model, filter_by_quality, score_quality
from shelfmill.llm.rule_ensemble import fit_rules
from tests.llm.corpus import (
    documents,
    keeps_clashes,
    build_edge_case_rows,
    generate_text,
)
from tests.support import create_df, get_physical_plan, read_table_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_sparse_rule_ensemble_recovers_conjunction_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    features = rng.uniform(size=(3000, 4))
    y_true = (features[:, 0] > 0.3) & (features[:, 2] <= 0.6)
    model = fit_rules(
        features[:2000],
        "abcd",
        (y_true ^ (rng.uniform(size=3000) < 0.1))[:2000].astype(float),
        penalty=0.3,
    )
    top_rule = max(model.weights, key=lambda rule: abs(model.weights[rule]))
    assert {("a", True), ("c", False)} <= {
        condition[:2] for condition in top_rule
    } and len(model.weights) < 25

    held_out_df = spark.createDataFrame(
        pa.table(dict(zip("abcd", features[2000:].T.copy())))
    )
    scores = np.array(
        held_out_df.select(model.probability(struct("*"))).collect()
    ).ravel()
    columns = dict(zip("abcd", features[2000:].T))
    contributions = (
        weight * np.all([condition.holds(columns) for condition in rule], axis=0)
        for rule, weight in model.weights.items()
    )
    assert scores == pytest.approx(
        1 / (1 + np.exp(-model.intercept - sum(contributions)))
    )
    assert np.mean((scores >= 0.5) == y_true[2000:]) > 0.98


def test_per_class_recall_on_held_out_documents(spark, folders):
    scored = {
        row.doc_id: row
        for row in queries.quality_scores(spark, folders["medium"]).collect()
    }
    assert len(scored) == len(read_table_rows(folders["medium"], "documents"))
    held_out = [
        row
        for row in read_table_rows(folders["medium"], "labels")
        if scored[row["doc_id"]].held_out
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    scored[row["doc_id"]].predicted == label
                    for row in held_out
                    if row["quality"] == label
                ]
            )
            > 0.9
        )


def test_scores_edge_case_rows_and_detects_low_quality_tail_in_long_text(spark):
    rng = random.Random(0)
    high_quality_rows = [
        (doc_id, generate_text(rng, rng.randint(20, 300))) for doc_id in range(40)
    ]
    low_quality_rows = [
        (doc_id, generate_text(rng, 80).replace(" ", "### "))
        for doc_id in range(40, 60)
    ]
    low_quality_tail_row = (
        99,
        generate_text(rng, 20_000)
        + " "
        + generate_text(rng, 150_000).replace(" ", "### "),
    )
    rows = [
        *high_quality_rows,
        *low_quality_rows,
        low_quality_tail_row,
        *build_edge_case_rows(),
    ]
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(60)]
    edge_case_labels = [
        (0, 1),
        (None, 0),
        (5, None),
        (6, 7),
        (-50, 0),
        (-50, 1),
        (12345, 0),
    ]
    docs_df = documents(spark, rows).withColumn("score", lit("old"))

    model = fit_quality_model(
        docs_df, create_df(spark, labels + edge_case_labels, LABELS_SCHEMA)
    )
    assert model == fit_quality_model(docs_df, create_df(spark, labels, LABELS_SCHEMA))
    scored = score_quality(docs_df, model).collect()
    assert len(scored) == len(rows) and all(map(keeps_clashes, scored))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert len({row.score for row in scored if not row.text}) == 1
    filtered_df = filter_by_quality(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert {row.doc_id for row in filtered_df.collect()} & set(range(100)) == set(
        range(40)
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1)], 0.75), ([(1, 0)], 0.25)]
)
def test_returns_constant_score_with_too_few_labels(spark, labels, score):
    docs_df = documents(spark, [(1, "one"), (2, None)])
    model = fit_quality_model(docs_df, create_df(spark, labels, LABELS_SCHEMA))
    assert [
        row.score for row in score_quality(docs_df, model).collect()
    ] == pytest.approx([score, score])
