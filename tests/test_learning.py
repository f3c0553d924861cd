"""Tests for learned models, against exact definitions where available or else held-out labels."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql.functions import array_compact, expr

from shelfmatch.learning import classifier, pairs
from shelfmatch.operators.records import with_title_forms
from shelfmatch.plans.blocking.sql import CANDIDATE_PAIRS_SQL
from shelfmatch.plans.inputs import read_labelled_pairs, read_matcher
from shelfmatch.plans.learned import queries
from shelfmatch.plans.learned.sql import CHEAP_TEST_OUTCOMES_SQL, LABELLED_EVIDENCE_SQL
from shelfmatch.plans.matching.sql import BEST_PRODUCT_SQL
from shelfmatch.settings import DIRECT_GROUP_SIZE
from tests import brute_force, sample_tables
from tests.support import evaluate_column, run_sql


def pair_of(row):
    return row["listing_id"], row["product_id"]


@pytest.fixture(scope="module")
def held_out(medium_dir):
    labelled = run_sql(LABELLED_EVIDENCE_SQL, medium_dir)
    return {pair_of(row): row for row in labelled if row["listing_id"] % 5 == 0}


def test_em_weights_match_reference_fit_on_all_pairs(spark, odd_dir):
    pairs = run_sql(CHEAP_TEST_OUTCOMES_SQL, odd_dir)
    agreements = np.array([list(pair.values()) for pair in pairs])
    prior, m_probs, u_probs = 0.1, np.full(4, 0.9), np.full(4, 0.1)
    for _ in range(20):
        p_match = prior * np.where(agreements, m_probs, 1 - m_probs).prod(axis=1)
        p_non_match = (1 - prior) * np.where(agreements, u_probs, 1 - u_probs).prod(
            axis=1
        )
        posterior = p_match / (p_match + p_non_match)
        means = (
            posterior.mean(),
            np.average(agreements, 0, posterior),
            np.average(agreements, 0, 1 - posterior),
        )
        prior, m_probs, u_probs = (np.clip(mean, 1e-6, 1 - 1e-6) for mean in means)

    fitted = {
        row[0]: row[1:] for row in queries.em_match_weights(spark, odd_dir).collect()
    }
    assert fitted == {
        name: pytest.approx((*rates, prior))
        for name, *rates in zip(pairs[0], m_probs, u_probs)
    }


def test_score_weights_minimize_regularized_log_loss(spark, odd_dir):
    pairs = run_sql(LABELLED_EVIDENCE_SQL, odd_dir)
    factors = dict(queries.learned_score_weights(spark, odd_dir).collect())
    intercept = np.log(factors.pop("intercept"))
    weights = np.log(list(factors.values()))
    features = np.array(
        [[pair[f"has_{name}"] for name in factors] for pair in pairs], float
    )
    errors = 1 / (1 + np.exp(-features @ weights - intercept)) - [
        pair["is_match"] for pair in pairs
    ]
    gradient = [
        errors.mean(),
        *(features.T @ errors / len(pairs) + 2 * 0.005 * weights),
    ]
    assert gradient == pytest.approx([0] * 9, abs=1e-9)


def test_calibration_matches_isotonic_regression(spark, odd_dir):
    labels = defaultdict(list)
    for pair in run_sql(LABELLED_EVIDENCE_SQL, odd_dir):
        labels[pair["similarity"]].append(pair["is_match"])
    groups = [labels[score] for score in sorted(labels)]

    def compute_isotonic_fit(index):
        ends = range(index + 1, len(groups) + 1)
        return max(
            min(np.concatenate(groups[start:end]).mean() for end in ends)
            for start in range(index + 1)
        )

    assert sorted(
        map(tuple, queries.learned_score_calibration(spark, odd_dir).collect())
    ) == [
        (
            score,
            len(labels[score]),
            sum(labels[score]),
            pytest.approx(compute_isotonic_fit(index)),
        )
        for index, score in enumerate(sorted(labels))
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.em_match_weights,
        queries.learned_score_weights,
        queries.learned_score_calibration,
        queries.learned_pair_classifier,
    ],
)
def test_empty_training_data_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_pair_classifier_auc_meets_or_exceeds_similarity_baseline(
    spark, medium_dir, held_out
):
    predictions = queries.learned_pair_classifier(spark, medium_dir).collect()
    assert sorted(map(pair_of, predictions)) == sorted(held_out)
    learned = [
        (row.probability, held_out[pair_of(row)]["is_match"]) for row in predictions
    ]
    baseline = [(pair["similarity"], pair["is_match"]) for pair in held_out.values()]
    assert brute_force.area_under_curve(learned) >= max(
        0.9, brute_force.area_under_curve(baseline)
    )


def test_learned_matching_improves_recall_at_high_precision(
    spark, medium_dir, held_out
):
    rows = queries.learned_best_product(spark, medium_dir).collect()
    true_matches = {pair for pair, row in held_out.items() if row["is_match"]}
    accepted = {pair_of(row) for row in rows if row.accepted} & set(held_out)
    baseline = set(map(pair_of, run_sql(BEST_PRODUCT_SQL, medium_dir)))
    assert len(accepted & true_matches) >= 0.9 * len(accepted)
    assert len(accepted & true_matches) > len(baseline & true_matches)


def predict_best_matches_exhaustively(spark, data_dir, model_path):
    matcher = read_matcher(spark, data_dir, merge_copies=False)
    candidates_df = matcher.pairs(with_title_forms(matcher.in_blocks(matcher.listings)))
    scored_df = pairs.score_pairs(candidates_df, model_path)
    rows = scored_df.orderBy(
        "probability", "product", ascending=[True, False]
    ).collect()
    assert sorted(map(pair_of, rows)) == sorted(
        map(pair_of, run_sql(CANDIDATE_PAIRS_SQL, data_dir))
    )
    return {row.listing_id: (row.product_id, row.probability) for row in rows}


def test_learned_matching_selects_top_prediction_from_saved_model(
    spark, odd_dir, tmp_path
):
    rows = queries.learned_best_product(spark, odd_dir, str(tmp_path)).collect()
    expected = predict_best_matches_exhaustively(
        spark, odd_dir, f"{tmp_path}/pair_model"
    )
    assert {row.listing_id: row[1:3] for row in rows} == expected and len(rows) == len(
        expected
    )
    stored = spark.read.parquet(f"{tmp_path}/accepted").collect()
    assert sorted(stored) == sorted(row[:3] for row in rows if row.probability >= 0.5)


@pytest.mark.parametrize(
    "label", ["is_match", "NOT is_match", "hash(listing_id) % 2 = 0"]
)
def test_large_block_search_matches_exhaustive_scoring_for_any_model(
    spark, odd_dir, tmp_path, configure, label
):
    train_df = read_labelled_pairs(spark, odd_dir)
    model_path = str(tmp_path / "model")
    pairs.train_pair_classifier(
        train_df.withColumn("is_match", expr(label)), model_path
    )
    configure(DIRECT_GROUP_SIZE, 1)
    actual = pairs.predict_best_products(
        read_matcher(spark, odd_dir), model_path
    ).collect()
    assert {row[0]: row[1:] for row in actual} == predict_best_matches_exhaustively(
        spark, odd_dir, model_path
    )


def test_code_ending_extracts_suffix_after_full_model_code(spark):
    long_prefix = "a" * 120
    cases = {
        ("acme qx 750k red", "qx750"): "k",
        ("acme qx750 ii", "qx 750"): " ii",
        ("qx750", "qx750"): "",
        ("aqx750", "qx750"): None,
        ("acme", ""): None,
        (f"{long_prefix}2 alike {long_prefix}1 real", f"{long_prefix}1"): " real",
    }
    rows = [(title, title.replace(" ", ""), model) for title, model in cases]
    schema = "title_words string, title_code string, model_words string"
    assert evaluate_column(spark, pairs.code_ending(), schema, rows) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("query", "model"),
    [
        (queries.learned_pair_classifier, "pair_model"),
        (queries.learned_best_product, "pair_model"),
        (queries.learned_accessory_filter, "accessory_model"),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, odd_dir, tmp_path, query, model
):
    rows = sample_tables.make_edge_case_rows()
    flipped_labels = {"match": "accessory", "accessory": "other"}
    rows["match_reviews"] = [
        row if row[1] % 5 else (*row[:3], flipped_labels.get(row[3], "match"), *row[4:])
        for row in rows["match_reviews"]
    ]
    weights = []
    for data_dir in (odd_dir, sample_tables.write(tmp_path, rows)):
        query(spark, data_dir, str(tmp_path))
        weights.append(
            LogisticRegressionModel.load(f"{tmp_path}/{model}").coefficients.toArray()
        )
    assert weights[0].any() and np.array_equal(*weights)


def test_accessory_filter_auc_on_held_out_listings(spark, medium_dir):
    scored_df = queries.learned_accessory_filter(spark, medium_dir)
    test_rows = scored_df.filter(
        "listing_id % 5 = 0 AND is_accessory IS NOT NULL"
    ).collect()
    auc = brute_force.area_under_curve(
        [(row.probability, row.is_accessory) for row in test_rows]
    )
    assert auc >= 0.85


def test_maker_imputation_accuracy_on_held_out_listings(spark, medium_dir):
    rows = queries.learned_maker_imputation(spark, medium_dir).collect()
    is_correct = [
        row.predicted_maker == row.known_maker for row in rows if row.known_maker
    ]
    assert len(rows) > len(is_correct) >= 200 and np.mean(is_correct) >= 0.9


def test_new_product_discovery_recovers_removed_products(spark, medium_dir, tmp_path):
    def normalize(text):
        return "".join(brute_force.tokenize(text or ""))

    def get_product_key(product):
        return normalize(product["manufacturer"]), normalize(product["model"])

    popular = run_sql(
        f"""FROM products SEMI JOIN (
                SELECT product_id FROM ({BEST_PRODUCT_SQL}) GROUP BY ALL HAVING count(*) >= 10
            ) USING (product_id) ORDER BY product_id""",
        medium_dir,
    )
    removed = {
        get_product_key(product): normalize(product["family"])
        for product in popular[::2]
    }
    table_names = ("listings", "products", "match_reviews")
    tables = {name: run_sql(f"FROM {name}", medium_dir) for name in table_names}
    tables["products"] = [
        row for row in tables["products"] if get_product_key(row) not in removed
    ]
    rows = {name: [row.values() for row in table] for name, table in tables.items()}

    assignments = queries.learned_new_products(
        spark, sample_tables.write(tmp_path, rows)
    ).collect()
    proposed = {get_product_key(row): normalize(row.family) for row in assignments}
    recovered = removed.keys() & proposed.keys()
    assert len({row.listing_id for row in assignments}) == len(assignments)
    assert len(recovered) >= 0.85 * len(removed)
    assert np.mean([proposed[key] == removed[key] for key in recovered]) >= 0.85
    assert not any(
        get_product_key(row) in proposed
        for row in tables["products"]
        if row["product_name"]
    )


def test_batch_prediction_matches_mllib_without_per_row_feature_vectors(
    spark, tmp_path, capsys
):
    words = ["", "é光😀", "x" * 301, *("abcdefghi"[:size] for size in range(1, 10))]
    term_lists = [
        [],
        [None],
        *([word, None, words[n // 2], word] for n, word in enumerate(words)),
    ]
    labelled = [(terms, n % 3 == 0) for n, terms in enumerate(term_lists)]
    train_df = spark.createDataFrame(labelled, "terms array<string>, label boolean")
    classifier.train(train_df, "label", model_path := str(tmp_path / "model"))

    hashing_tf = HashingTF(
        numFeatures=classifier.HASHED_FEATURES, binary=True, inputCol="known"
    )
    non_null_terms_df = train_df.withColumn("known", array_compact("terms"))
    features_df = hashing_tf.setOutputCol("features").transform(non_null_terms_df)
    expected = LogisticRegressionModel.load(model_path).transform(features_df).collect()
    predictions_df = classifier.predict(train_df, model_path)
    actual = [row.probability for row in predictions_df.collect()]
    assert actual == pytest.approx([row.probability[1] for row in expected], rel=1e-12)
    predictions_df.explain(extended=True)
    assert "features#" not in capsys.readouterr().out
