"""Check type casting, categorical encoding and the persisted training sets."""

from __future__ import annotations

import math
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql.types import StructType

from propensity.operators.encoding import CodeBook
from propensity.operators.lookup import recode
from propensity.operators.outliers import Fences
from propensity.operators.reshape import cast_to_schema
from propensity.plans.campaign import ALL_FEATURES, CATEGORICAL, NUMERIC, policyholders
from propensity.plans.features import prepare_training_sets
from propensity.sources.outputs import read_output
from propensity.sources.tables import local_table
from tests.support import (
    assert_same_rows,
    class_weights,
    column,
    encode,
    collect_records,
    read_clean_contacts,
)


def retype_as_strings(spark, values):
    df = local_table(spark, [(value,) for value in values], "Code double")
    return column(
        collect_records(cast_to_schema(df, StructType.fromDDL("code string"))), "code"
    )


def test_numeric_codes_are_cast_to_shortest_string(spark):
    expected = {
        28.0: "28.0",
        73.5: "73.5",
        math.nan: "NaN",
        None: None,
        0.001: "0.001",
        0.0005: "5.0E-4",
        1e7: "1.0E7",
        -2e23: "-2.0E23",
        2.82879384806159e17: "2.82879384806159E17",
        2.0**-44: "5.684341886080802E-14",
    }
    assert retype_as_strings(spark, expected) == list(expected.values())


def test_code_strings_round_trip_with_same_digit_count_as_repr(spark):
    rng = random.Random(2)
    values = [
        float(f"{rng.randrange(1, 10 ** rng.randint(1, 17))}e{rng.randint(-30, 30)}")
        for _ in range(5000)
    ]
    for value, text in zip(values, retype_as_strings(spark, values), strict=True):
        actual_digits, repr_digits = (
            Decimal(s).normalize().as_tuple().digits for s in (text, repr(value))
        )
        assert (float(text), len(actual_digits)) == (value, len(repr_digits))


def test_codes_are_ordered_by_frequency_with_null_and_unseen_last(spark):
    codebook = CodeBook.fit(
        local_table(spark, [*"bbaacccd", *[[None]] * 9], "x string"), ["x"]
    )
    encoded_df = codebook.encode(local_table(spark, [*"cabdz", [None]], "x string"))
    actual = encoded_df.select(
        "x_index", codebook.is_unseen("x"), codebook.indicators("x")
    ).collect()
    assert [tuple(row) for row in actual] == [
        (0, False, [1, 0, 0, 0]),
        (1, False, [0, 1, 0, 0]),
        (2, False, [0, 0, 1, 0]),
        (3, False, [0, 0, 0, 1]),
        (4, True, [0, 0, 0, 0]),
        (4, False, [0, 0, 0, 0]),
    ]


def test_all_null_column_has_no_codes(spark):
    df = local_table(spark, [[None]], "x string")
    codebook = CodeBook.fit(df, ["x"])
    encoded_df = codebook.encode(df).select(
        "x_index", codebook.indicators("x"), codebook.active_slots(["x"])
    )
    assert tuple(encoded_df.first()) == (0, [], [])


def test_codes_match_mllib_string_indexer(spark, sample_dir):
    df = policyholders(spark, sample_dir)
    output_cols = [f"{name}_mllib" for name in CATEGORICAL]
    indexer = StringIndexer(
        inputCols=list(CATEGORICAL), outputCols=output_cols, handleInvalid="keep"
    )
    encoded_df = CodeBook.fit(df, CATEGORICAL).encode(indexer.fit(df).transform(df))
    assert encoded_df.where(
        " OR ".join(f"{name}_index != {name}_mllib" for name in CATEGORICAL)
    ).isEmpty()


def test_recode_maps_numeric_codes_to_display_names(spark):
    lookup_df = local_table(
        spark, [("x", 1, "one")], "column_name string, code int, display_name string"
    )
    df = local_table(spark, [(1,), (2,), (None,)], "x int")
    assert column(collect_records(recode(df, lookup_df, ["x"])), "x") == [
        "one",
        "2",
        None,
    ]


def test_unknown_features_are_rejected():
    with pytest.raises(ValueError, match="shoe_size"):
        ALL_FEATURES.only(["age", "shoe_size"])


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_encoding_is_fit_on_training_split_only(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    output_dir = str(tmp_path)
    prepared = collect_records(prepare_training_sets(spark, data_dir, output_dir))
    split_by_id = {row["id"]: row["data_split"] for row in prepared}
    clean_rows = read_clean_contacts(data_dir)
    train_rows = [row for row in clean_rows if split_by_id[row["id"]] == "train"]
    copies_by_label = dict(
        zip(
            column(train_rows, "response"),
            class_weights(train_rows).tolist(),
            strict=True,
        )
    )
    expected = [
        {
            "id": row["id"],
            "response": row["response"],
            "data_split": split_by_id[row["id"]],
            "copies": (
                copies_by_label[row["response"]]
                if split_by_id[row["id"]] == "train"
                else 1
            ),
            "features": features,
        }
        for row, features in zip(
            clean_rows,
            encode(clean_rows, ALL_FEATURES.names, train_rows).tolist(),
            strict=True,
        )
    ]
    assert_same_rows(prepared, expected)

    assert read_output(spark, output_dir, "sets/data_split=train").count() == len(
        train_rows
    )
    assert read_output(spark, output_dir, "sets/data_split=test").count() == len(
        clean_rows
    ) - len(train_rows)
    oversampled = collect_records(read_output(spark, output_dir, "train_oversampled"))
    assert Counter(column(oversampled, "id")) == Counter(
        row["id"] for row in train_rows for _ in range(copies_by_label[row["response"]])
    )
    fences = Fences.from_table(read_output(spark, output_dir, "fences"), NUMERIC)
    codebook = CodeBook.from_table(
        read_output(spark, output_dir, "category_codes"), CATEGORICAL
    )
    contacts_df = policyholders(spark, data_dir).where("response IN (0, 1)")
    reencoded_df = codebook.encode(fences.clean(contacts_df)).select(
        ALL_FEATURES.encoded_names
    )
    assert sorted(map(list, reencoded_df.collect())) == sorted(
        column(prepared, "features")
    )
