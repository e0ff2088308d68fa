"""DuckDB reference queries for the exact results of :mod:`propensity.plans.evaluation`."""

from propensity.plans.campaign_sql import CONFUSION_COLUMNS, RATE_COLUMNS

_SCORED_CTE = """
    scored AS (
        SELECT *, probability[2] AS score
        FROM model_scores
        WHERE response IN (0, 1) AND data_split IN ('train', 'test') AND NOT isnan(probability[2])
    )"""

_CURVE_CTE = f"""
    {_SCORED_CTE},
    curve AS (
        SELECT *, row_number() OVER falling AS place,
               (sum(positives) OVER falling)::BIGINT AS tp,
               (sum(negatives) OVER falling)::BIGINT AS fp,
               nullif(sum(positives) OVER whole, 0) AS n_positive,
               nullif(sum(negatives) OVER whole, 0) AS n_negative,
               lead((positives, negatives)) OVER falling AS next_step
        FROM (
            SELECT model_name, data_split, score,
                   sum(response) AS positives, sum(1 - response) AS negatives
            FROM scored
            GROUP BY ALL
        )
        WINDOW whole AS (PARTITION BY model_name, data_split),
               falling AS (PARTITION BY model_name, data_split ORDER BY score DESC)
    )"""


def _rank_sum_auc(table: str, group_by: str, score: str) -> str:
    """Build a subquery for ROC AUC using the Mann-Whitney formula on the positives' midranks."""
    return f"""(
        SELECT {group_by},
               sum(response)::BIGINT AS n_positive, sum(1 - response)::BIGINT AS n_negative,
               (sum(response * mid_rank) - n_positive * (n_positive + 1) / 2)
                   / nullif(n_positive * n_negative, 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY {score})
                      + (count(*) OVER (PARTITION BY {group_by}, {score}) - 1) / 2 AS mid_rank
            FROM {table}
            WHERE NOT isnan({score})
        )
        GROUP BY {group_by}
    )"""


POSITIVE_PROBABILITY = """
    SELECT score_id, model_name, id, response AS label,
           if(isnan(probability[2]), NULL, probability[2]) AS score
    FROM model_scores
"""

MISCLASSIFIED_ROWS = """
    SELECT score_id, model_name, id, data_split, if(response = 0, 'fp', 'fn') AS error_kind
    FROM model_scores
    WHERE response = 0 AND prediction = 1 OR response = 1 AND prediction = 0
"""

CONFUSION_METRICS = f"""
    SELECT model_name, data_split, {CONFUSION_COLUMNS}, {RATE_COLUMNS}
    FROM model_scores
    WHERE response IN (0, 1) AND prediction IN (0, 1) AND data_split IN ('train', 'test')
    GROUP BY model_name, data_split
"""

OVERFIT_CHECK = f"""
    SELECT model_name, metric,
           max(rate) FILTER (data_split = 'train') AS train_value,
           max(rate) FILTER (data_split = 'test') AS test_value,
           train_value - test_value AS gap
    FROM ({CONFUSION_METRICS})
    UNPIVOT INCLUDE NULLS
        (rate FOR metric IN (accuracy, sensitivity, specificity, balanced_accuracy))
    GROUP BY model_name, metric
"""

COMPARE_SCORED_MODELS = f"""
    WITH kept AS (
        SELECT *
        FROM model_scores
        WHERE data_split = 'test' AND response IN (0, 1) AND prediction IN (0, 1)
        QUALIFY row_number() OVER (PARTITION BY model_name, id ORDER BY score_id DESC) = 1
    ),
    rivals AS (SELECT id, model_name AS rival, prediction = response AS is_right FROM kept)
    SELECT model_name, rival, count(*) AS n_common,
           count(*) FILTER (prediction = response AND NOT is_right) AS n_wins, {RATE_COLUMNS}
    FROM kept JOIN rivals USING (id)
    WHERE model_name != rival
    GROUP BY model_name, rival
"""

SCORE_AUC = f"""
    WITH {_SCORED_CTE}
    SELECT areas.*, raw_areas.auc AS raw_auc
    FROM {_rank_sum_auc("scored", "model_name, data_split", "score")} areas
    LEFT JOIN {_rank_sum_auc("scored", "model_name, data_split", "raw_prediction[2]")} raw_areas
        USING (model_name, data_split)
"""

ROC_CURVE = f"""
    WITH {_CURVE_CTE}
    SELECT model_name, data_split, place AS point_no, score AS threshold, tp, fp,
           fp / n_negative AS fpr, tp / n_positive AS tpr
    FROM curve
    UNION ALL
    SELECT model_name, data_split, 0, NULL, 0, 0, 0 / n_negative, 0 / n_positive
    FROM curve
    WHERE place = 1
"""

PREDICTION_ROC_CURVE = f"""
    WITH points AS (
        SELECT model_name, data_split, tp, tn, fp, fn,
               unnest([NULL, 1, 0])::DOUBLE AS threshold,
               unnest([0, 1 - specificity, 1]) AS fpr,
               unnest([0, sensitivity, 1]) AS tpr,
               unnest([0, (1 - specificity) * sensitivity / 2, balanced_accuracy]) AS area
        FROM ({CONFUSION_METRICS})
        WHERE balanced_accuracy IS NOT NULL
    )
    SELECT model_name, data_split, row_number() OVER falling - 1 AS point_no,
           threshold, fpr, tpr, area
    FROM points
    WHERE threshold IS NULL OR if(threshold = 1, tp + fp, tn + fn) > 0
    WINDOW falling AS (PARTITION BY model_name, data_split ORDER BY threshold DESC NULLS FIRST)
"""

ROC_CURVE_AREA = f"""
    WITH {_CURVE_CTE},
    drawn AS (SELECT * FROM curve WHERE n_positive > 0 AND n_negative > 0),
    points AS (
        SELECT model_name, data_split, place, score AS threshold,
               fp / n_negative AS fpr, tp / n_positive AS tpr
        FROM drawn
        WHERE place = 1 OR next_step IS DISTINCT FROM (positives, negatives)
        UNION ALL
        SELECT model_name, data_split, 0, NULL, 0, 0 FROM drawn WHERE place = 1
    ),
    strips AS (
        SELECT *,
               coalesce((fpr - lag(fpr) OVER along) * (tpr + lag(tpr) OVER along) / 2, 0) AS strip
        FROM points
        WINDOW along AS (PARTITION BY model_name, data_split ORDER BY place)
    )
    SELECT model_name, data_split, row_number() OVER onward - 1 AS point_no, threshold, fpr, tpr,
           sum(strip) OVER onward AS area
    FROM strips
    WINDOW onward AS (PARTITION BY model_name, data_split ORDER BY place)
"""

BALANCED_THRESHOLD = f"""
    WITH {_CURVE_CTE},
    chosen AS (
        SELECT model_name,
               first(score ORDER BY abs(tp * n_negative - (n_negative - fp) * n_positive), place)
                   AS threshold
        FROM curve
        WHERE data_split = 'train' AND n_positive > 0 AND n_negative > 0
        GROUP BY model_name
    )
    SELECT model_name, threshold,
           avg(is_right) FILTER (data_split = 'train' AND response = 1) AS train_sensitivity,
           avg(is_right) FILTER (data_split = 'train' AND response = 0) AS train_specificity,
           avg(is_right) FILTER (data_split = 'test' AND response = 1) AS test_sensitivity,
           avg(is_right) FILTER (data_split = 'test' AND response = 0) AS test_specificity
    FROM (
        SELECT *, ((score >= threshold) = (response = 1))::INT AS is_right
        FROM scored JOIN chosen USING (model_name)
    )
    GROUP BY model_name, threshold
"""

METRICS_BY_CHANNEL = f"""
    WITH {_SCORED_CTE},
    channels AS (
        SELECT DISTINCT id, policy_sales_channel
        FROM past_campaign
        WHERE NOT isnan(policy_sales_channel)
    ),
    placed AS (SELECT * FROM scored LEFT JOIN channels USING (id))
    SELECT * FROM {_rank_sum_auc("placed", "model_name, data_split, policy_sales_channel", "score")}
"""

RESPONSE_GAINS = f"""
    WITH {_SCORED_CTE},
    placed AS (
        SELECT *, 10 * (rank() OVER (whole ORDER BY score DESC) - 1)
                  // count(*) OVER whole AS tenths
        FROM scored
        WINDOW whole AS (PARTITION BY model_name, data_split)
    ),
    deciles AS (
        SELECT model_name, data_split, (tenths + 1)::INT AS decile,
               count(*) AS n, sum(response)::BIGINT AS n_positive, min(score) AS min_score
        FROM placed
        GROUP BY ALL
    )
    SELECT *, sum(n) OVER so_far / sum(n) OVER whole AS contacted,
           sum(n_positive) OVER so_far / nullif(sum(n_positive) OVER whole, 0) AS gain,
           gain / contacted AS lift
    FROM deciles
    WINDOW whole AS (PARTITION BY model_name, data_split), so_far AS (whole ORDER BY decile)
"""
