"""Per-group ROC analysis of continuous scores, for any number of rows and distinct scores.

Rows are first counted per distinct score, so ties are aggregated before the shuffle.
Cumulative counts are then computed by :class:`~propensity.operators.ordered.OrderedGroups`.
Rows whose label is not 0 or 1, or whose score is null or NaN, are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, row_number, when

from propensity.functions.literals import sql_double, sql_name
from propensity.functions.numeric import nan_to_null
from propensity.operators.confusion import CONFUSION_CELLS, RATES, with_rates
from propensity.operators.joins import left_join
from propensity.operators.ordered import OrderedGroups
from propensity.operators.sampling import SPLIT, TEST, TRAIN, filter_valid_labels
from propensity.sources.storage import checkpoint_reliably

# A row is predicted as class 1 if its probability is strictly above this threshold.
DECISION_THRESHOLD = 0.5

# Approximations start with this many equal-width bins on [0, 1], plus underflow and overflow bins.
_N_BINS = 2**15
# A downsampled curve keeps a point each time fpr + tpr reaches a new multiple of 1 / this value.
_DOWNSAMPLING_STEPS = 1000

# Concordant pairs for the negatives at a score: higher-scoring positives count 1, ties count 0.5.
_CONCORDANT_PAIRS = "negatives * (running_positives - positives / 2)"
_AUC = f"try_divide(sum({_CONCORDANT_PAIRS}), double(sum(positives)) * sum(negatives)) AS auc"
_FPR = "try_divide(running_negatives, total_negatives)"
_TPR = "try_divide(running_positives, total_positives)"
_HAS_BOTH_CLASSES = "total_positives > 0 AND total_negatives > 0"


def positive_class_score(df: DataFrame, column: str) -> Column:
    """Extract the class 1 score from an array or MLlib vector; null if missing or NaN."""
    scores = col(column)
    if isinstance(df.schema[column].dataType, VectorUDT):
        scores = when(scores.isNotNull(), vector_to_array(scores))
    return nan_to_null(get(scores, 1))


@dataclass(frozen=True)
class Roc:
    """Per-group ROC curves, stored as descending distinct scores with cumulative counts."""

    steps: OrderedGroups

    @classmethod
    def of(
        cls,
        df: DataFrame,
        label: str,
        score: str,
        by: Sequence[str] = (),
        weight: str | None = None,
    ) -> Roc:
        """Build exact ROC curves. ``weight`` names a column of integer frequency weights."""
        return cls.from_counts(
            _count_by_score(_prepare_outcomes(df, label, score, by, weight), by), by
        )

    @classmethod
    def from_counts(cls, counts: DataFrame, by: Sequence[str]) -> Roc:
        """Build curves from ``*by, score, positives, negatives``, one row per group and score."""
        scores = OrderedGroups.by_number(counts, by, "score", descending=True)
        points = scores.with_columns({"points": lit(1)})
        return cls(points.with_running_totals("positives", "negatives", "points"))

    def where(self, condition: Column) -> Roc:
        """Filter the curves by a condition on the grouping columns."""
        return Roc(replace(self.steps, rows=self.steps.rows.where(condition)))

    def areas(self) -> DataFrame:
        """Return ``n_positive, n_negative, auc`` per group. Tied pairs count as 0.5."""
        return self._per_group(
            "sum(positives) AS n_positive", "sum(negatives) AS n_negative", _AUC
        )

    def metrics(self, threshold: float = DECISION_THRESHOLD) -> DataFrame:
        """Return confusion matrix counts, rates and ``auc``, predicting 1 above ``threshold``."""
        above_threshold = f"score > {sql_double(threshold)}"
        counts = self._per_group(
            f"sum(if({above_threshold}, positives, 0)) AS tp",
            f"sum(if({above_threshold}, 0, negatives)) AS tn",
            f"sum(if({above_threshold}, negatives, 0)) AS fp",
            f"sum(if({above_threshold}, 0, positives)) AS fn",
            _AUC,
        )
        return with_rates(counts).select(
            *self.steps.by, *CONFUSION_CELLS, *RATES, "auc"
        )

    def points(self) -> DataFrame:
        """Return ``point_no, threshold, tp, fp, fpr, tpr`` for the origin and every score."""
        return self._from_origin(
            self.steps.rows.withColumnRenamed("running_points", "point_no"),
            tp="running_positives",
            fp="running_negatives",
            fpr=_FPR,
            tpr=_TPR,
        )

    def corners(self) -> DataFrame:
        """Return ``point_no, threshold, fpr, tpr, area`` for groups that have both classes.

        An intermediate point is dropped if the steps before and after it are equal. This affects
        neither the plotted curve nor ``area``, the cumulative trapezoidal area.
        """
        is_redundant = "next_positives <=> positives AND next_negatives <=> negatives"
        flagged = self.steps.with_next("positives", "negatives").with_columns(
            {
                "kept": F.expr(f"int(running_points = 1 OR NOT ({is_redundant}))"),
                "won": F.expr(_CONCORDANT_PAIRS),
            }
        )
        totals = flagged.with_running_totals("kept", "won").rows
        corners_df = totals.where(f"kept = 1 AND {_HAS_BOTH_CLASSES}")
        return self._from_origin(
            corners_df.withColumnRenamed("running_kept", "point_no"),
            fpr=_FPR,
            tpr=_TPR,
            area="try_divide(running_won, double(total_positives) * total_negatives)",
        )

    def thinned(self) -> DataFrame:
        """Return downsampled curves as ``point_no, threshold, fpr, tpr``.

        Each group with both classes has at most 2,001 points. Every dropped point is within 0.001
        of the previous retained point in both FPR and TPR.
        """
        prev_rate_sum = (
            "try_divide(running_negatives - negatives, total_negatives)"
            " + try_divide(running_positives - positives, total_positives)"
        )
        sampled_df = self.steps.rows.where(
            f"floor(({_FPR} + {_TPR}) * {_DOWNSAMPLING_STEPS}) > floor(({prev_rate_sum}) * {_DOWNSAMPLING_STEPS})"
        )
        row_num = row_number().over(
            Window.partitionBy(*self.steps.by).orderBy(*self.steps.order)
        )
        return self._from_origin(
            sampled_df.withColumn("point_no", row_num), fpr=_FPR, tpr=_TPR
        )

    def gains(self) -> DataFrame:
        """Return the gains table: ``decile, n, n_positive, min_score, contacted, gain, lift``.

        Deciles are assigned by the fraction of rows with a higher score, so decile 1 holds the top
        scores and ties share a decile. ``contacted`` and ``gain`` are the cumulative fractions of
        all rows and of positives, respectively.
        """
        running_n = "running_positives + running_negatives"
        n_rows = "total_positives + total_negatives"
        decile = f"int(10 * ({running_n} - positives - negatives) DIV ({n_rows})) + 1 AS decile"
        deciles = self.steps.rows.groupBy(*self.steps.by, F.expr(decile)).agg(
            F.expr("sum(positives + negatives) AS n"),
            F.expr("sum(positives) AS n_positive"),
            F.expr("min(score) AS min_score"),
            F.expr(f"max(({running_n}) / ({n_rows})) AS contacted"),
            F.expr(f"max({_TPR}) AS gain"),
        )
        return deciles.withColumn("lift", F.expr("gain / contacted"))

    def _per_group(self, *aggregates: str) -> DataFrame:
        return self.steps.rows.groupBy(*self.steps.by).agg(*map(F.expr, aggregates))

    def _from_origin(self, points: DataFrame, **metrics: str) -> DataFrame:
        """Evaluate the metrics at each point, adding the origin (all 0 or null) before point 1."""
        point_fields = ", ".join(f"{expr} AS {name}" for name, expr in metrics.items())
        origin_fields = ", ".join(
            f"0 * {expr} AS {name}" for name, expr in metrics.items()
        )
        point = (
            f"struct(bigint(point_no) AS point_no, score AS threshold, {point_fields})"
        )
        origin = f"struct(0L AS point_no, double(NULL) AS threshold, {origin_fields})"
        inline_sql = (
            f"inline(if(point_no = 1, array({origin}, {point}), array({point})))"
        )
        return points.select(*self.steps.by, F.expr(inline_sql))


def approx_auc(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    max_error: float = 0.001,
) -> DataFrame:
    """Approximate :meth:`Roc.areas` to within ``max_error``.

    This normally takes one scan and shuffles only the bins. Pairs within a bin are treated as
    ties, so each is off by at most 0.5.
    """
    error_sql = (
        "try_divide(sum(if(is_mixed, double(positives) * negatives, 0)) / 2,"
        " double(sum(positives)) * sum(negatives))"
    )
    return _build_binned_roc(
        _prepare_outcomes(df, label, score, by), by, error_sql, max_error
    ).areas()


def approx_roc_points(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    max_gap: float = 0.009,
) -> DataFrame:
    """Approximate :meth:`Roc.thinned` at the same cost as :func:`approx_auc`.

    Returned points lie on the exact curve, and every omitted point is within ``max_gap`` of one.
    """
    gap_sql = (
        "greatest(try_divide(max(if(is_mixed, positives, 0)), sum(positives)),"
        " try_divide(max(if(is_mixed, negatives, 0)), sum(negatives)))"
    )
    error_sql = f"if(sum(positives) > 0 AND sum(negatives) > 0, {gap_sql}, NULL)"
    max_error = max_gap - 1 / _DOWNSAMPLING_STEPS
    return _build_binned_roc(
        _prepare_outcomes(df, label, score, by), by, error_sql, max_error
    ).thinned()


def find_balanced_thresholds(
    df: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    """Find the training score at which sensitivity and specificity are closest, per group.

    The input must have a ``data_split`` column. The result has ``threshold`` and both rates for the
    train and test splits, predicting 1 at or above the threshold. Gaps are compared exactly, and
    ties go to the highest score.
    """
    outcomes = _prepare_outcomes(
        df.where(col(SPLIT).isin(TRAIN, TEST)), label, score, [*by, SPLIT]
    )
    sums = {
        f"{split}_{count_col}": f"sum(if({SPLIT} = '{split}', {count_col}, 0))"
        for split in (TRAIN, TEST)
        for count_col in ("positives", "negatives")
    }
    counts = outcomes.groupBy(*by, "score").agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in sums.items()]
    )
    steps = OrderedGroups.by_number(
        counts, by, "score", descending=True
    ).with_running_totals(*sums)
    candidates = steps.rows.where(
        "train_positives + train_negatives > 0"
        " AND total_train_positives > 0 AND total_train_negatives > 0"
    )
    # |tp/P - tn/N| * P * N is an integer. Use decimals, as it overflows 64 bits on large tables.
    gap = (
        "abs(cast(running_train_positives AS decimal(18)) * total_train_negatives"
        " - cast(total_train_negatives - running_train_negatives AS decimal(18))"
        " * total_train_positives)"
    )
    rates = ", ".join(
        f"try_divide(running_{split}_positives, total_{split}_positives) AS {split}_sensitivity,"
        f" try_divide(total_{split}_negatives - running_{split}_negatives, total_{split}_negatives)"
        f" AS {split}_specificity"
        for split in (TRAIN, TEST)
    )
    best = F.expr(
        f"min_by(struct(score AS threshold, {rates}), struct({gap}, -score)) AS best"
    )
    return candidates.groupBy(*by).agg(best).select(*by, "best.*")


def _prepare_outcomes(
    df: DataFrame, label: str, score: str, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return ``*by, score, positives, negatives`` for each row with a valid label and score."""
    weight_sql = sql_name(weight) if weight else "1"
    outcomes = filter_valid_labels(df, label).selectExpr(
        *map(sql_name, by),
        f"double({sql_name(score)}) AS score",
        f"if({sql_name(label)} = 1, {weight_sql}, 0) AS positives",
        f"if({sql_name(label)} = 0, {weight_sql}, 0) AS negatives",
    )
    return outcomes.where("score IS NOT NULL AND NOT isnan(score)")


def _class_sums() -> list[Column]:
    return [
        F.expr("sum(positives) AS positives"),
        F.expr("sum(negatives) AS negatives"),
    ]


def _count_by_score(outcomes: DataFrame, by: Sequence[str]) -> DataFrame:
    return outcomes.groupBy(*by, "score").agg(*_class_sums())


def _build_binned_roc(
    outcomes: DataFrame, by: Sequence[str], error_sql: str, max_error: float
) -> Roc:
    """Build ROC curves from binned scores, representing each bin by its minimum score.

    ``error_sql`` aggregates a group's bins into an error bound; only bins with several distinct
    scores (``is_mixed``) contribute. Groups whose scores cluster so tightly that the bound exceeds
    ``max_error`` fall back to exact counts.
    """
    bin_index = F.expr(
        f"floor(greatest(-1, least(score * {_N_BINS}, {_N_BINS + 1}))) AS bin"
    )
    bins = checkpoint_reliably(
        outcomes.groupBy(*by, bin_index).agg(
            F.expr("min(score) < max(score) AS is_mixed"),
            F.expr("min(score) AS score"),
            *_class_sums(),
        )
    )
    errors = bins.groupBy(*by).agg(F.expr(f"{error_sql} AS error"))
    fallback_groups = errors.where(col("error") > max_error)
    counts = bins.drop("bin", "is_mixed")
    if fallback_groups.isEmpty():
        return Roc.from_counts(counts, by)
    if not by:
        return Roc.from_counts(_count_by_score(outcomes, by), by)
    approx = left_join(counts, fallback_groups, by).where("error IS NULL").drop("error")
    exact = _count_by_score(
        left_join(outcomes, fallback_groups, by).where("error IS NOT NULL"), by
    )
    return Roc.from_counts(approx.unionByName(exact), by)
