"""Tests for the modelling jobs: brute-force invariant checks and holdout metrics on sample data."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from propensity.plans import studies, training, tuning
from propensity.plans.campaign import ALL_FEATURES, SELECTED_FEATURES, COLUMNS
from propensity.plans.exports_sql import CLEAN_CAMPAIGN_CSV, LOAD_CAMPAIGN_CSV
from propensity.plans.feeds_sql import STREAM_SCREEN_LEADS
from propensity.sources.outputs import read_output
from tests.support import (
    assert_same_rows,
    class_weights,
    column,
    encode,
    exact_roc_curve,
    pairwise_auc,
    sorted_non_missing,
    collect_records,
    run_sql,
    read_table_records,
    read_clean_contacts,
)

SELECTED_FEATURE_NAMES = SELECTED_FEATURES.names


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def n_used(sample_dir):
    return len(read_clean_contacts(sample_dir))


class ReferenceLogLoss:
    """Weighted log loss (optional L2 penalty) on cleaned contacts, minimised by Newton's method."""

    def __init__(self, data_dir, names, ridge=0.0):
        self.rows = read_clean_contacts(data_dir)
        self.labels = np.array(column(self.rows, "response"))
        self.weights = class_weights(self.rows) / class_weights(self.rows).sum()
        self.inputs = np.insert(encode(self.rows, names, self.rows), 0, 1, axis=1)
        centred = self.inputs - self.weights @ self.inputs
        self.penalty = ridge * (self.weights @ centred**2)

    def probabilities(self, coefs):
        return 1 / (1 + np.exp(-self.inputs @ coefs))

    def loss(self, coefs):
        margins = self.inputs @ coefs
        log_loss = self.weights @ (np.logaddexp(0, margins) - self.labels * margins)
        return log_loss + self.penalty @ coefs**2 / 2

    def best_terms(self):
        coefs = np.zeros(self.inputs.shape[1])
        for _ in range(25):
            p = self.probabilities(coefs)
            gradient = (
                self.inputs.T @ (self.weights * (p - self.labels))
                + self.penalty * coefs
            )
            hessian = self.inputs.T * (self.weights * p * (1 - p)) @ self.inputs
            coefs -= np.linalg.solve(hessian + np.diag(self.penalty), gradient)
        return coefs


def only(rows, names):
    return [{name: row[name] for name in names} for row in rows]


def side(rows, split):
    return [row for row in rows if row["data_split"] == split]


def held_out_auc(rows):
    test_rows = side(rows, "test")
    return pairwise_auc(column(test_rows, "response"), column(test_rows, "probability"))


def n_counted(row):
    return row["tp"] + row["tn"] + row["fp"] + row["fn"]


def weighted_response_rates(rows, names):
    """Return the class-weighted response rate, grouped by the given columns."""
    totals = defaultdict(lambda: [0, 0])
    for row, weight in zip(rows, class_weights(rows), strict=True):
        totals[tuple(row[name] for name in names)][row["response"]] += weight
    return {key: pos / (neg + pos) for key, (neg, pos) in totals.items()}


def assert_tree_scores(scored, data_dir):
    cols = ["id", *SELECTED_FEATURE_NAMES, "response"]
    assert_same_rows(only(scored, cols), only(read_clean_contacts(data_dir), cols))
    assert all(row["prediction"] == (row["probability"] > 0.5) for row in scored)
    for (probability,), rate in weighted_response_rates(
        side(scored, "train"), ["probability"]
    ).items():
        assert probability == pytest.approx(rate)


def report(spark, output_dir, name):
    return collect_records(read_output(spark, str(output_dir), f"reports/{name}"))


def trapezoidal_auc(points):
    curve = sorted(points, key=lambda point: point["point_no"])
    return np.trapezoid(column(curve, "tpr"), column(curve, "fpr"))


def get_best_trial(trials, metric):
    (best,) = [trial for trial in trials if trial["is_best"]]
    assert best[metric] == max(column(trials, metric))
    return best


def test_logistic_coefficients_minimise_log_loss(spark, data_dir):
    coefs = dict(training.logistic_coefficients(spark, data_dir).collect())
    assert list(coefs) == ["intercept", *ALL_FEATURES.names]
    reference = ReferenceLogLoss(data_dir, ALL_FEATURES.names)
    min_loss = reference.loss(reference.best_terms())
    assert reference.loss(np.array(list(coefs.values()))) == pytest.approx(
        min_loss, rel=1e-6
    )


def test_objective_converges_from_intercept_only_loss(spark, data_dir):
    iterations, history = zip(
        *training.logistic_objective_history(spark, data_dir).collect(), strict=True
    )
    reference = ReferenceLogLoss(data_dir, ALL_FEATURES.names, ridge=0.01)
    rate = reference.weights @ reference.labels
    assert iterations == tuple(range(len(history))) and len(history) <= 11
    assert history[0] == pytest.approx(
        -rate * np.log(rate) - (1 - rate) * np.log(1 - rate)
    )
    assert all(current <= previous for previous, current in pairwise(history))
    assert history[-1] == pytest.approx(
        reference.loss(reference.best_terms()), rel=1e-3
    )


def test_logistic_scores_and_roc_match_maximum_likelihood_fit(spark, data_dir):
    reference = ReferenceLogLoss(data_dir, SELECTED_FEATURE_NAMES)
    probs = reference.probabilities(reference.best_terms())
    prob_by_features = {
        tuple(row[name] for name in SELECTED_FEATURE_NAMES): p
        for row, p in zip(reference.rows, probs, strict=True)
    }
    scored = collect_records(training.logistic_scores(spark, data_dir))
    assert sorted(column(scored, "id")) == sorted(column(reference.rows, "id"))
    expected = [
        prob_by_features[tuple(row[name] for name in SELECTED_FEATURE_NAMES)]
        for row in scored
    ]
    np.testing.assert_allclose(column(scored, "probability"), expected, rtol=1e-3)

    point_indices, fpr, tpr = np.array(
        sorted(training.logistic_training_roc(spark, data_dir).collect())
    ).T
    assert list(point_indices) == list(range(len(point_indices)))
    assert (fpr[0], tpr[0], fpr[-1], tpr[-1]) == (0, 0, 1, 1)
    curve = np.array([(0, 0), *exact_roc_curve(reference.labels, probs).values()])
    assert all(
        np.abs(curve - point).max(axis=1).min() < 0.01
        for point in zip(fpr, tpr, strict=True)
    )
    assert np.trapezoid(tpr, fpr) == pytest.approx(
        pairwise_auc(reference.labels, probs), abs=0.001
    )


def test_deep_tree_predicts_response_rate_per_feature_combination(spark, data_dir):
    scored = collect_records(training.decision_tree_scores(spark, data_dir))
    assert_tree_scores(scored, data_dir)
    rates = weighted_response_rates(
        side(scored, "train"), [*SELECTED_FEATURE_NAMES, "probability"]
    )
    assert [key[-1] for key in rates] == pytest.approx(list(rates.values()))
    assert held_out_auc(scored) > (0.84 if len(scored) > 30_000 else 0.7)


def test_tree_split_rules_reproduce_node_weights(spark, data_dir):
    nodes = {
        node["node_id"]: node
        for node in collect_records(training.decision_tree_nodes(spark, data_dir))
    }
    contacts = read_clean_contacts(data_dir)
    totals = defaultdict(lambda: [0, 0])
    for row, weight in zip(contacts, class_weights(contacts), strict=True):
        node_id = 1
        while True:
            totals[node_id][row["response"]] += weight
            feature = nodes[node_id]["feature"]
            threshold = nodes[node_id]["threshold"]
            if feature is None:
                break
            left_values = nodes[node_id]["left_values"]
            goes_left = (
                row[feature] in left_values
                if left_values
                else row[feature] <= threshold
            )
            node_id = 2 * node_id + (not goes_left)
    assert 4 < max(nodes) < 64
    assert {
        node_id: [n["n_negative"], n["n_positive"]] for node_id, n in nodes.items()
    } == totals
    impurity = {
        node_id: neg * pos / (neg + pos) for node_id, (neg, pos) in totals.items()
    }
    for node_id, node in nodes.items():
        assert node["prediction"] == (node["n_positive"] > node["n_negative"])
        if node["feature"] is None:
            assert (node["threshold"], node["left_values"]) == (None, None)
        else:
            assert impurity[2 * node_id] + impurity[2 * node_id + 1] < impurity[node_id]


def test_lead_scores_equal_response_rate_of_matching_contacts(
    spark, data_dir, tmp_path
):
    scored = collect_records(training.score_new_leads(spark, data_dir, str(tmp_path)))
    leads = {
        row["message_id"]: row for row in read_table_records(data_dir, "new_leads")
    }
    assert sorted(column(scored, "message_id")) == sorted(leads)
    assert read_output(spark, str(tmp_path), "scored_leads").count() == len(leads)
    rates = weighted_response_rates(
        read_clean_contacts(data_dir), SELECTED_FEATURE_NAMES
    )
    for row in scored:
        lead = leads[row["message_id"]]
        assert (
            (row["probability"] is None)
            == (row["prediction"] is None)
            == (lead["age"] is None)
        )
        if (features := tuple(lead[name] for name in SELECTED_FEATURE_NAMES)) in rates:
            assert row["probability"] == pytest.approx(rates[features])


def test_feature_importance_selects_three_informative_features(spark, sample_dir):
    ranked = sorted(
        training.feature_importance(spark, sample_dir).collect(),
        key=lambda row: row.importance_rank,
    )
    assert [row.importance_rank for row in ranked] == list(range(1, 11))
    assert {row.feature for row in ranked[:3]} == set(SELECTED_FEATURE_NAMES)
    assert sum(row.importance for row in ranked) == pytest.approx(1)
    for row in ranked:
        assert (ALL_FEATURES.names[row.slot], row.importance > 0.05) == (
            row.feature,
            row.selected,
        )


def test_feature_vectors_are_rebuilt_from_selected_features(spark, data_dir, tmp_path):
    rows = collect_records(
        training.project_selected_features(spark, data_dir, str(tmp_path))
    )
    ranked = sorted(
        report(spark, tmp_path, "importances"), key=lambda row: row["importance_rank"]
    )
    names = [row["feature"] for row in ranked if row["selected"]]
    contacts = read_clean_contacts(data_dir)
    assert_same_rows(
        rows,
        [
            {
                "id": row["id"],
                "response": row["response"],
                "feature_names": names,
                "features": vector,
            }
            for row, vector in zip(
                contacts, encode(contacts, names, contacts).tolist(), strict=True
            )
        ],
    )


def test_random_forest_generalises_to_test_split(spark, sample_dir):
    scored = collect_records(training.random_forest_scores(spark, sample_dir))
    assert_same_rows(only(scored, COLUMNS), read_clean_contacts(sample_dir))
    assert held_out_auc(scored) > 0.84
    test_rows = side(scored, "test")
    assert (
        pairwise_auc(column(test_rows, "response"), column(test_rows, "prediction"))
        > 0.76
    )


def test_tree_grid_search(spark, sample_dir, n_used):
    trials = collect_records(tuning.tune_decision_tree(spark, sample_dir))
    assert len({(trial["max_depth"], trial["max_bins"]) for trial in trials}) == 25
    assert all(
        trial["n_judged"] == n_used and trial["mean_auc"] > 0.75 for trial in trials
    )
    best = get_best_trial(trials, "mean_auc")
    assert best["mean_auc"] > 0.85 and best["max_depth"] > 2


def test_tuned_tree_is_refitted_and_compared_to_baseline(spark, sample_dir):
    scored = collect_records(tuning.tuned_tree_scores(spark, sample_dir))
    assert_tree_scores(scored, sample_dir)
    variants = {
        row["variant"]: row
        for row in collect_records(studies.compare_tuning(spark, sample_dir))
    }
    baseline = variants["baseline"]
    tuned = variants["tuned"]
    assert (baseline["max_depth"], baseline["max_bins"]) == (30, 160)
    assert {(row["max_depth"], row["max_bins"]) for row in scored} == {
        (tuned["max_depth"], tuned["max_bins"])
    }
    assert tuned["auc"] == pytest.approx(held_out_auc(scored))
    outcomes = [(row["response"], row["prediction"]) for row in side(scored, "test")]
    counts = [outcomes.count(cell) for cell in [(1, 1), (0, 0), (0, 1), (1, 0)]]
    assert [tuned[cell] for cell in ("tp", "tn", "fp", "fn")] == counts
    assert min(baseline["auc"], tuned["auc"]) > 0.84


def test_logistic_grid_search(spark, sample_dir, n_used):
    trials = collect_records(tuning.tune_logistic_regression(spark, sample_dir))
    assert column(trials, "n_judged") == [n_used] * 54
    assert get_best_trial(trials, "mean_metric")["mean_metric"] > 0.72
    strong_l1 = [
        trial
        for trial in trials
        if (trial["reg_param"], trial["elastic_net"]) == (2, 1)
    ]
    assert column(strong_l1, "mean_metric") == [0.5] * 6


def test_tuned_logistic_model_generalises_to_test_split(spark, sample_dir, n_used):
    test, train = collect_records(
        tuning.tuned_logistic_metrics(spark, sample_dir).orderBy("data_split")
    )
    assert n_counted(train) + n_counted(test) == n_used
    assert test["balanced_accuracy"] > 0.72
    assert test["balanced_accuracy"] == pytest.approx(
        train["balanced_accuracy"], abs=0.03
    )


def test_holdout_grid_search(spark, sample_dir, n_used):
    trials = collect_records(tuning.tune_logistic_holdout(spark, sample_dir))
    assert column(trials, "n_used") == [n_used] * 12
    (n_evaluated,) = set(column(trials, "n_judged"))
    assert n_evaluated / n_used == pytest.approx(0.2, abs=0.01)
    assert get_best_trial(trials, "auc")["auc"] > 0.79


def test_cross_validation_reports_per_fold_metrics(spark, sample_dir, n_used):
    rows = collect_records(tuning.cross_validate_logistic(spark, sample_dir))
    for reg_param in (0.1, 0.01):
        folds = [row for row in rows if row["reg_param"] == reg_param]
        assert sorted(column(folds, "fold")) == list(range(5))
        assert {sum(column(folds, "n_judged")), *column(folds, "n_used")} == {n_used}
        assert column(folds, "mean_auc") == pytest.approx(
            [np.mean(column(folds, "auc"))] * 5
        )
    assert min(column(rows, "auc")) > 0.79
    best_auc = max(column(rows, "mean_auc"))
    assert [row["mean_auc"] for row in rows if row["is_best"]] == [best_auc] * 5


def test_classifiers_are_compared_on_same_split(spark, sample_dir, n_used, tmp_path):
    rows = collect_records(
        studies.compare_classifiers(spark, sample_dir, str(tmp_path))
    )
    (n_train,), (n_test,) = (
        {*map(n_counted, side(rows, split))} for split in ("train", "test")
    )
    assert column(rows, "n_used") == [n_train + n_test] * 6 == [n_used] * 6
    aucs = {row["model_name"]: row["auc"] for row in side(rows, "test")}
    assert aucs["logistic"] > 0.79 and aucs["forest"] > 0.84 and aucs["tree"] > 0.7
    curve = report(spark, tmp_path, "tree_test_roc")
    assert trapezoidal_auc(curve) == pytest.approx(aucs["tree"], abs=0.001)


def test_score_log_contains_raw_predictions_per_model(spark, data_dir, tmp_path):
    score_log = collect_records(
        studies.classifier_score_log(spark, data_dir, str(tmp_path))
    )
    assert read_output(spark, str(tmp_path), "score_log").count() == len(score_log)
    contacts = only(read_clean_contacts(data_dir), ["id", "response"])
    for name, min_auc in {"logistic": 0.77, "forest": 0.84, "tree": 0.7}.items():
        model_rows = [row for row in score_log if row["model_name"] == name]
        assert_same_rows(only(model_rows, ["id", "response"]), contacts)
        raw, probs = (
            np.array(column(model_rows, c)) for c in ("raw_prediction", "probability")
        )
        unnormalised = np.exp(raw / 2) if name == "logistic" else raw
        np.testing.assert_allclose(
            probs, unnormalised / unnormalised.sum(axis=1, keepdims=True)
        )
        assert column(model_rows, "prediction") == list(probs[:, 1] > 0.5)
        scored = [row | {"probability": row["probability"][1]} for row in model_rows]
        assert len(model_rows) < 30_000 or held_out_auc(scored) > min_auc
        if name != "tree":
            np.testing.assert_allclose(raw.sum(axis=1), 20 if name == "forest" else 0)
    train_rows = side(model_rows, "train")
    leaf_weights = defaultdict(lambda: np.zeros(2))
    for row, weight in zip(train_rows, class_weights(train_rows), strict=True):
        leaf_weights[tuple(row["raw_prediction"])][row["response"]] += weight
    for leaf, totals in leaf_weights.items():
        assert list(totals) == [weight * (totals.sum() // sum(leaf)) for weight in leaf]


def test_deployed_model_flags_outliers_and_scores_raw_leads(spark, data_dir):
    scored = collect_records(training.deploy_response_model(spark, data_dir))
    leads = {
        row["message_id"]: row for row in read_table_records(data_dir, "new_leads")
    }
    expected = run_sql(STREAM_SCREEN_LEADS, data_dir).to_pylist()
    cols = ["message_id", "id", "outliers"]
    assert_same_rows(only(scored, cols), only(expected, cols))
    (selected,) = {tuple(row["feature_names"]) for row in scored}
    assert list(selected) == sorted(selected) and "vehicle_damage" in selected
    rates = weighted_response_rates(read_clean_contacts(data_dir), selected)
    matches = []
    for row in scored:
        if row["outliers"]:
            assert (row["raw_prediction"], row["probability"], row["prediction"]) == (
                None,
            ) * 3
            continue
        assert row["probability"] == row["raw_prediction"][1] / sum(
            row["raw_prediction"]
        )
        if (
            features := tuple(leads[row["message_id"]][name] for name in selected)
        ) in rates:
            matches.append(row["prediction"] == (rates[features] > 0.5))
    assert sum(matches) >= 0.95 * len(matches)


def test_logistic_auc_stays_high_after_feature_selection(
    spark, sample_dir, n_used, tmp_path
):
    rows = collect_records(studies.logistic_study(spark, sample_dir, str(tmp_path)))
    importances = report(spark, tmp_path, "importances")
    assert {row["feature"] for row in importances if row["selected"]} == set(
        SELECTED_FEATURE_NAMES
    )
    (train_metrics,) = [
        row for row in side(rows, "train") if row["feature_set"] == "selected"
    ]
    curve = report(spark, tmp_path, "selected_training_roc")
    assert trapezoidal_auc(curve) == pytest.approx(train_metrics["auc"], abs=0.001)
    assert {row["feature_set"]: row["features"].split(",") for row in rows} == {
        "all": sorted(ALL_FEATURES.names),
        "selected": sorted(SELECTED_FEATURE_NAMES),
    }
    assert sum(map(n_counted, rows)) == 2 * n_used
    assert len(rows) == 4 and min(column(rows, "auc")) > 0.79


def test_label_and_one_hot_encodings_have_similar_accuracy(spark, sample_dir):
    label, one_hot = collect_records(
        studies.compare_encodings(spark, sample_dir).orderBy("variant")
    )
    assert n_counted(label) == n_counted(one_hot)
    assert min(label["balanced_accuracy"], one_hot["balanced_accuracy"]) > 0.77
    assert label["balanced_accuracy"] == pytest.approx(
        one_hot["balanced_accuracy"], abs=0.02
    )


def test_oversampling_and_undersampling_balance_same_training_split(
    spark, sample_dir, n_used
):
    over, under = collect_records(
        studies.compare_resampling(spark, sample_dir).orderBy("variant")
    )
    n_major = over["fit_negative"]
    n_minor = under["fit_positive"]
    assert n_major + n_minor + n_counted(over) == n_used and n_counted(
        over
    ) == n_counted(under)
    assert over["fit_positive"] == n_major // n_minor * n_minor
    assert under["fit_negative"] == pytest.approx(
        n_major / (n_major // n_minor), rel=0.07
    )
    assert min(over["balanced_accuracy"], under["balanced_accuracy"]) > 0.77


def test_response_study_runs_end_to_end_from_csv_directory(spark, sample_dir, tmp_path):
    lines_by_file = defaultdict(list)
    for line in sorted(
        read_table_records(sample_dir, "export_lines"), key=lambda line: line["line_no"]
    ):
        lines_by_file[line["file_name"]].append(line["line_text"])
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines))
    output_dir = tmp_path / "output"

    rows = collect_records(
        studies.response_study(spark, str(tmp_path), str(output_dir))
    )

    variants = ["logistic", "forest", "tree", "tuned", "one_hot", "undersampled"]
    assert sorted(column(rows, "variant")) == sorted(variants)
    labelled = run_sql(
        f"FROM ({CLEAN_CAMPAIGN_CSV}) WHERE response IN (0, 1)", sample_dir
    )
    assert (
        set(column(rows, "n_used")) == {labelled.num_rows}
        and len({*map(n_counted, rows)}) == 1
    )
    assert min(column(rows, "auc")) > 0.55 and max(column(rows, "auc")) > 0.82
    reports = {
        p.name: report(spark, output_dir, p.name)
        for p in output_dir.glob("*/reports/*")
    }
    loaded, clean = (
        run_sql(sql, sample_dir) for sql in (LOAD_CAMPAIGN_CSV, CLEAN_CAMPAIGN_CSV)
    )
    assert_data_reports(reports, loaded, clean, labelled)
    assert_model_reports(reports, {row["variant"]: row for row in rows})


def assert_data_reports(reports, loaded, clean, labelled):
    assert column(reports["shape"], "n_rows") == [loaded.num_rows] * 12
    null_counts = {row["column_name"]: row["n_null"] for row in reports["nulls"]}
    assert null_counts == {name: loaded[name].null_count for name in COLUMNS}
    for fence in reports["fences"]:
        values = sorted_non_missing(loaded[fence["column_name"]].to_pylist())
        quartiles = np.quantile(values, [0.25, 0.75], method="inverted_cdf")
        assert [fence["q1"], fence["q3"]] == list(quartiles)
    (retention,) = reports["retention"]
    assert (retention["n_before"], retention["n_after"]) == (
        loaded.num_rows,
        clean.num_rows,
    )
    max_ages = [
        row["max_value"] for row in reports["statistics"] if row["column_name"] == "age"
    ]
    assert sorted(max_ages) == [
        sorted_non_missing(table["age"].to_pylist())[-1] for table in (clean, loaded)
    ]
    genders = [
        row for row in reports["category_shares"] if row["column_name"] == "gender"
    ]
    assert {(row["response"], row["value"]): row["n"] for row in genders} == Counter(
        (row["response"], row["gender"])
        for row in labelled.to_pylist()
        if row["gender"] is not None
    )


def assert_model_reports(reports, test_metrics):
    class_counts = {
        (row["stage"], row["response"]): row["n"] for row in reports["class_balance"]
    }
    n_major = class_counts["train", 0]
    n_minor = class_counts["train", 1]
    assert (
        n_major + n_minor + n_counted(test_metrics["tree"])
        == test_metrics["tree"]["n_used"]
    )
    assert class_counts["oversampled", 1] == n_major // n_minor * n_minor
    assert class_counts["undersampled", 0] == pytest.approx(
        n_major / (n_major // n_minor), rel=0.15
    )
    assert sum(column(reports["importances"], "importance")) == pytest.approx(1)
    assert column(reports["tree_search"], "n_judged") == [n_major + n_minor] * 25
    get_best_trial(reports["tree_search"], "mean_metric")
    assert set(column(reports["train_against_test"], "variant")) == set(test_metrics)
    for row in reports["train_against_test"]:
        assert row["test_value"] == pytest.approx(
            test_metrics[row["variant"]][row["metric"]]
        )
    for variant in ("tree", "tuned"):
        curve = [
            point for point in reports["tree_test_roc"] if point["variant"] == variant
        ]
        assert trapezoidal_auc(curve) == pytest.approx(
            test_metrics[variant]["auc"], abs=0.001
        )
