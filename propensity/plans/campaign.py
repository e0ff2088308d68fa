"""Campaign configuration: tables, column roles, feature sets and hyperparameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from propensity.models.examples import Examples
from propensity.models.logistic import Logistic
from propensity.models.search import build_param_grid
from propensity.models.tree import Tree
from propensity.operators.encoding import Features
from propensity.operators.outliers import Fences
from propensity.operators.sampling import with_fold, with_split
from propensity.sources.tables import read_table

POLICYHOLDERS = "policyholders"
PAST_CAMPAIGN = "past_campaign"
NEW_LEADS = "new_leads"
MODEL_SCORES = "model_scores"
CODE_NAMES = "code_names"

KEY = "id"
LABEL = "response"
CHANNEL = "policy_sales_channel"

# The twelve campaign columns, in table and export order.
COLUMNS = (
    "id",
    "gender",
    "age",
    "driving_license",
    "region_code",
    "previously_insured",
    "vehicle_age",
    "vehicle_damage",
    "annual_premium",
    "policy_sales_channel",
    "vintage",
    "response",
)
NUMERIC = ("age", "annual_premium", "vintage")
CATEGORICAL = tuple(name for name in COLUMNS if name not in (KEY, LABEL, *NUMERIC))

# All other export columns are strings, so that codes such as 28.0 stay categorical.
_NUMBER_TYPES = {
    "age": IntegerType(),
    "annual_premium": DoubleType(),
    "vintage": IntegerType(),
    "response": IntegerType(),
}
EXPORT_SCHEMA = StructType(
    [StructField(name, _NUMBER_TYPES.get(name, StringType())) for name in COLUMNS]
)

# Low-cardinality categorical columns, suitable for profiling by class.
PROFILE_COLUMNS = (
    "gender",
    "driving_license",
    "previously_insured",
    "vehicle_age",
    "vehicle_damage",
)

# All features, in feature vector order.
ALL_FEATURES = Features(
    (
        "gender",
        "vehicle_age",
        "vehicle_damage",
        "age",
        "driving_license",
        "region_code",
        "previously_insured",
        "annual_premium",
        "policy_sales_channel",
        "vintage",
    ),
    CATEGORICAL,
)
# The production model's features, which carry nearly all of the signal.
SELECTED_FEATURES = ALL_FEATURES.only(("vehicle_damage", "age", "previously_insured"))

# Manually chosen tree hyperparameters, and the grids for hyperparameter search.
DEEP_TREE = Tree(max_depth=30, max_bins=160)
SHALLOW_TREE = Tree(max_depth=5, max_bins=32)
TREE_GRID = build_param_grid(
    Tree, max_depth=(2, 5, 10, 20, 30), max_bins=(10, 20, 40, 80, 100)
)
LOGISTIC_GRID = build_param_grid(
    Logistic,
    reg_param=(0.01, 0.5, 2.0),
    elastic_net=(0.0, 0.5, 1.0),
    fit_intercept=(False, True),
    max_iter=(10, 100, 1000),
)
HOLD_OUT_GRID = build_param_grid(
    Logistic,
    reg_param=(0.1, 0.01),
    elastic_net=(0.0, 0.5, 1.0),
    fit_intercept=(False, True),
)
RIDGE_GRID = build_param_grid(Logistic, reg_param=(0.1, 0.01), max_iter=(10,))


def policyholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current campaign table, which has one row per contact with its response."""
    return read_table(spark, data_dir, POLICYHOLDERS)


def clean_policyholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the contacts and remove outliers, using IQR bounds fitted on the full table."""
    df = policyholders(spark, data_dir)
    return Fences.fit(df, NUMERIC).clean(df)


def build_examples(clean_df: DataFrame, features: Features = ALL_FEATURES) -> Examples:
    """Build examples from cleaned, labelled contacts, with ``data_split`` and ``fold`` by customer.

    Each of the two columns is computed only in query plans that use it.
    """
    return Examples.of(with_fold(with_split(clean_df, KEY), KEY), features, LABEL)


def load_three_feature_examples(spark: SparkSession, data_dir: str) -> Examples:
    """Load current campaign examples with the selected features, which aggregate to a few rows."""
    return build_examples(clean_policyholders(spark, data_dir), SELECTED_FEATURES)


def load_ten_feature_examples(spark: SparkSession, data_dir: str) -> Examples:
    """Load current campaign examples with all features."""
    return build_examples(clean_policyholders(spark, data_dir), ALL_FEATURES)
