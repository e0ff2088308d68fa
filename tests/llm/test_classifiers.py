"""Tests for the quality and toxicity classifiers, evaluated on held-out documents."""

from __future__ import annotations

import pyarrow as pa
import pytest

from propensity.llm import jobs
from propensity.llm.compression_quality import CompressionClassifier
from propensity.llm.labels import labelled_sample
from propensity.llm.lexicon import INSULTS, Lexicon
from propensity.llm.toxicity import ToxicityModel
from propensity.sources.tables import local_table
from tests.llm.support import (
    make_documents_df,
    assert_conflicting_columns_unchanged,
    held_out,
    insulting,
    edge_case_documents,
    edge_case_labels,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import (
    assert_same_rows,
    column,
    pairwise_auc,
    collect_records,
    read_table_records,
)

PARAMETRIZE_CLASSIFIERS = pytest.mark.parametrize(
    ("job", "label", "threshold"),
    [(jobs.quality_scores, "quality", 0.3), (jobs.toxicity_scores, "toxic", 0.5)],
    ids=["quality", "toxicity"],
)


def make_labelled_df(spark, examples):
    return local_table(spark, examples, "text string, label int").coalesce(2)


def find_matched_terms(text, lexicon):
    ((_, matches),) = lexicon.matches(pa.array([text]))
    return [match.term for match in matches]


@PARAMETRIZE_CLASSIFIERS
def test_classifies_held_out_documents_accurately(spark, corpus, job, label, threshold):
    scored = collect_records(job(spark, corpus))
    assert len(scored) == len(read_table_records(corpus, "documents"))
    for row in scored:
        assert 0 <= row["score"] <= 1 and row["predicted"] == (
            row["score"] >= threshold
        )
        assert row["held_out"] == held_out(row["doc_id"], 5)
    labels = {row["doc_id"]: row[label] for row in read_table_records(corpus, "labels")}
    holdout = [
        row for row in scored if row["held_out"] and labels.get(row["doc_id"]) in (0, 1)
    ]
    assert (
        pairwise_auc(
            [labels[row["doc_id"]] for row in holdout], column(holdout, "score")
        )
        > 0.95
    )
    assert sum(
        row["predicted"] == labels[row["doc_id"]] for row in holdout
    ) > 0.95 * len(holdout)


@PARAMETRIZE_CLASSIFIERS
def test_scores_do_not_depend_on_source_or_held_out_labels(
    spark, odd_corpus, tmp_path, job, label, threshold
):
    labels = [
        (
            row | {label: int(not row.get(label))}
            if held_out(row.get("doc_id"), 5)
            else row
        )
        for row in edge_case_labels()
    ]
    modified_corpus = write_corpus(
        tmp_path, [row | {"source": "x"} for row in edge_case_documents()], labels
    )
    assert_same_rows(
        collect_records(job(spark, modified_corpus)),
        collect_records(job(spark, odd_corpus)),
    )


@pytest.mark.parametrize("kind", [CompressionClassifier, ToxicityModel])
@pytest.mark.parametrize("labels", [[], [0], [1] * 9, [0, 1]], ids=str)
def test_scores_are_valid_with_little_or_no_training_data(spark, kind, labels):
    model = kind.fit(
        make_labelled_df(spark, [(prose(i), label) for i, label in enumerate(labels)])
    )
    docs = with_conflicting_columns(
        make_documents_df(spark, [None, "", prose(50), prose(50)]), "score"
    )
    scored = collect_records(model.score(docs))
    null_score, empty_score, text_score, duplicate_score = column(scored, "score")
    assert (
        0 <= null_score == empty_score <= 1 and 0 <= text_score == duplicate_score <= 1
    )
    assert_conflicting_columns_unchanged(scored)


def test_labelled_sample_is_bounded_and_excludes_invalid_or_conflicting_labels(spark):
    docs = make_documents_df(spark, map(str, range(1000)))
    invalid_labels = [(0, 1), (None, 1), (1000, 1), (1, 7), (1, None)]
    labels_df = local_table(
        spark, [(i, 0) for i in range(1000)] + invalid_labels, "doc_id long, good int"
    )
    full_sample_df = labelled_sample(docs.union(docs), labels_df, "good", 5000)
    assert sorted(column(collect_records(full_sample_df), "key")) == list(
        range(1, 1000)
    )
    assert labelled_sample(docs, labels_df, "good", 100).count() == pytest.approx(
        100, abs=30
    )


# The insults and their obfuscated forms are synthetic test data.
@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOT!!", ["idiot*"]),
        ("1d10ts and m0r0ns", ["idiot*", "moron*"]),
        ("іdіοt", ["idiot*"]),
        ("ｓｔｕｐｉｄ, $tup!d, stu​pid$$$", ["stupid"] * 3),
        ("1oser loser", ["loser"] * 2),
        ("just shut\n up", ["shut up"]),
        ("a closer look at an oxymoron", []),
        ("a knee-jerk reply from a jerk about jerk chicken", ["jerk"]),
        ("", []),
    ],
)
def test_matches_obfuscated_terms_but_not_substrings_or_exceptions(text, terms):
    assert find_matched_terms(text, INSULTS) == terms


def test_matches_highest_weight_term_at_each_position():
    lexicon = Lexicon({"bad": 1, "bad egg": 3, "ba*": 2})
    expected_matches = [("bad egg", "", "bad"), ("ba*", "egg", "pear")]
    assert list(lexicon.matches(pa.array(["bad egg, bad pear"]))) == [
        (4, expected_matches)
    ]


def test_toxic_term_scores_lower_in_longer_text(spark):
    texts = ["What an idiot.", f"What an idiot. {prose(1, 2000)}", prose(1), None]
    docs = with_conflicting_columns(make_documents_df(spark, texts), "score")
    short_score, long_score, clean_score, null_score = column(
        collect_records(ToxicityModel().score(docs)), "score"
    )
    assert short_score > 0.5 > long_score > clean_score == null_score
    assert (
        collect_records(ToxicityModel().drop_toxic(docs)) == collect_records(docs)[1:]
    )


def test_learns_stems_and_exceptions_but_not_benign_words_from_duplicates(spark):
    benign_words = ["xylem", "yacht", "wrist", "crumb", "ozone", "umbra", "epoch"]
    duplicated_text = f"{' '.join(benign_words)} zorgnab quaxxy"
    toxic = [*map(insulting, range(60)), *[duplicated_text] * 15]
    clean = [*map(prose, range(100, 400)), f"{prose(7)} zorgon"]
    model = ToxicityModel.fit(
        make_labelled_df(spark, [(t, 1) for t in toxic] + [(t, 0) for t in clean])
    )
    assert find_matched_terms("z0rgblat zorgon quaxxy", model.lexicon) == [
        "zorg*",
        "quaxxy",
    ]
    assert find_matched_terms(" ".join(benign_words), model.lexicon) == []


def test_learns_insult_cooccurring_with_stronger_ones_but_not_rare_or_duplicated_words(
    spark,
):
    # The insults and the near-duplicate texts are synthetic test data.
    def make_toxic_text(seed, insults):
        parts = [f"{prose(10 * seed + i, 16)} {word}" for i, word in enumerate(insults)]
        return " ".join([*parts, prose(10 * seed + 9, 16)])

    strong_terms = ["quaxxy", "vorpax", "snazzok"]
    toxic = [
        make_toxic_text(i, ["grumph", *strong_terms] if i < 9 else strong_terms)
        for i in range(60)
    ]
    toxic += [
        make_toxic_text(i, ["umbra", *strong_terms]) for i in (100, 101, *[102] * 9)
    ]
    toxic += [toxic[0]] * 30
    for i in range(60, 100):
        benign_prefix = (
            f"{prose(i, 1)} yacht {prose(-i - 99, 1)}"
            if i < 75
            else "xylem yacht wrist"
        )
        toxic.append(f"{benign_prefix} {make_toxic_text(i, strong_terms)}")
    clean = map(prose, range(2000, 2400))
    model = ToxicityModel.fit(
        make_labelled_df(spark, [(t, 1) for t in toxic] + [(t, 0) for t in clean])
    )
    assert find_matched_terms("grumph quaxxy vorpax snazzok", model.lexicon) == [
        "grumph",
        *strong_terms,
    ]
    assert find_matched_terms("xylem yacht wrist umbra", model.lexicon) == []
