"""Churn and upgrade propensity models.

A *snapshot* holds a user's features from the four weeks before a date and their outcome over the
four weeks starting on it. The model is trained on snapshots whose label window has closed by the
cutoff, and scores the snapshot at the cutoff. Events from the cutoff on are used only for evaluation.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode, expr, lit

from playmart.functions.clock import DAY_MS, epoch_ms, time_bucket
from playmart.functions.events import is_logged_in, is_play
from playmart.operators.frames import literal_frame
from playmart.session import materialize
from playmart.sources.warehouse import Warehouse
from playmart.tables import TableSpec

log = logging.getLogger(__name__)

PERIOD_DAYS = 28

# Offset of each training snapshot from the cutoff, in days.
_TRAINING_OFFSET_DAYS = (-PERIOD_DAYS, -PERIOD_DAYS - 7)
_PAGES = (
    "Like",
    "Dislike",
    "Playlist",
    "Search",
    "Advert",
    "Plans",
    "Settings",
    "Help",
    "Error",
)
# Added to the request count in rate denominators to avoid inflated rates for low-activity users.
_RATE_SMOOTHING = 20

MODEL_QUALITY = TableSpec(
    "model_quality",
    {
        "outcome": "string",
        "cutoff": "date",
        "training_rows": "bigint",
        "scored_users": "bigint",
        "positive_users": "bigint",
        "roc_auc": "double",
    },
)


@dataclass(frozen=True)
class Outcome:
    """A prediction target, with SQL predicates on a snapshot for eligibility and the label."""

    name: str
    applies: str
    happened: str


CHURN = Outcome("churned", applies="recent_plays > 0", happened="later_plays = 0")
UPGRADE = Outcome(
    "upgraded", applies="recent_plays > 0 AND paid = 0", happened="later_paid > 0"
)


def predict(
    warehouse: Warehouse, events_df: DataFrame, outcome: Outcome, cutoff: date
) -> DataFrame:
    """Score users with the probability of the outcome and append a row to ``model_quality``."""
    labelled_df = (
        build_user_snapshots(events_df, cutoff)
        .where(outcome.applies)
        .selectExpr(
            "user_id",
            "as_of",
            "recent_plays",
            "features",
            f"double({outcome.happened}) AS label",
        )
    )
    features_df = materialize(labelled_df).withColumn(
        "features", array_to_vector(col("features"))
    )
    train_df = features_df.where("as_of < 0")
    scoring_df = features_df.where("as_of = 0")
    num_train, num_train_positive, num_scored, num_scored_positive = (
        features_df.selectExpr(
            "count_if(as_of < 0)",
            "count_if(as_of < 0 AND label = 1)",
            "count_if(as_of = 0)",
            "count_if(as_of = 0 AND label = 1)",
        ).first()
    )

    if 0 < num_train_positive < num_train:
        model = LogisticRegression(regParam=0.03, maxIter=50, tol=1e-4).fit(train_df)
        probability = vector_to_array(col("probability"))[1]
        scoring_df = model.transform(scoring_df).withColumn("score", probability)
    else:
        # Training requires both classes, so fall back to the Laplace-smoothed base rate.
        scoring_df = scoring_df.withColumn(
            "score", lit((num_train_positive + 1) / (num_train + 2))
        )

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    metrics = {
        "outcome": outcome.name,
        "cutoff": cutoff.isoformat(),
        "training_rows": num_train,
        "scored_users": num_scored,
        "positive_users": num_scored_positive,
        "roc_auc": (
            evaluator.evaluate(scoring_df)
            if 0 < num_scored_positive < num_scored
            else None
        ),
    }
    log.info("model quality: %s", metrics)
    warehouse.store(
        MODEL_QUALITY, literal_frame(warehouse.spark, [metrics], MODEL_QUALITY.ddl)
    )
    return scoring_df.selectExpr(
        "user_id",
        "recent_plays",
        f"label = 1 AS {outcome.name}",
        "round(score, 8) AS score",
    )


def build_user_snapshots(events_df: DataFrame, cutoff: date) -> DataFrame:
    """Build each user's training and scoring snapshots; ``as_of`` is in days from the cutoff.

    Events are scanned once and aggregated by user and day. All snapshots derive from that aggregate.
    """
    cutoff_ms = epoch_ms(cutoff)
    start_ms = cutoff_ms + (min(_TRAINING_OFFSET_DAYS) - PERIOD_DAYS) * DAY_MS
    visit_cols = [f"{page.lower()}_visits" for page in _PAGES]
    daily_activity_df = (
        events_df.where(is_logged_in())
        .where(f"ts >= {start_ms} AND ts < {cutoff_ms + PERIOD_DAYS * DAY_MS}")
        .groupBy(
            expr("userid AS user_id"),
            time_bucket(DAY_MS, f"ts - {cutoff_ms}").alias("day"),
        )
        .agg(
            expr("count(*) AS requests"),
            count_if(is_play()).alias("plays"),
            expr("count_if(level = 'paid') AS paid"),
            *(
                expr(f"count_if(page = '{page}') AS {name}")
                for page, name in zip(_PAGES, visit_cols)
            ),
        )
    )
    snapshots_df = (
        daily_activity_df.withColumn("as_of", explode(lit([*_TRAINING_OFFSET_DAYS, 0])))
        .withColumn("age", expr("as_of - day"))
        .where(f"age > -{PERIOD_DAYS} AND age <= {PERIOD_DAYS}")
        .groupBy("user_id", "as_of")
        .agg(
            *(
                expr(f"sum(if(age > 0, {c}, 0)) AS {c}")
                for c in ["requests", "paid", *visit_cols]
            ),
            expr("sum(if(age > 0, plays, 0)) AS recent_plays"),
            expr("sum(if(age BETWEEN 1 AND 7, plays, 0)) AS last_week_plays"),
            expr("count_if(age > 0 AND plays > 0) AS active_days"),
            expr(
                "min(age) FILTER (WHERE age > 0 AND plays > 0) AS days_since_last_play"
            ),
            expr(
                "max(age) FILTER (WHERE age > 0 AND plays > 0) AS days_since_first_play"
            ),
            expr("sum(if(age <= 0, plays, 0)) AS later_plays"),
            expr("sum(if(age <= 0, paid, 0)) AS later_paid"),
        )
    )
    feature_exprs = [
        "log1p(recent_plays)",
        "log1p(last_week_plays)",
        "log1p(active_days)",
        "days_since_last_play",
        "days_since_first_play",
        *(f"{name} / (requests + {_RATE_SMOOTHING})" for name in ["paid", *visit_cols]),
        *(f"log1p({name})" for name in visit_cols),
    ]
    return snapshots_df.withColumn(
        "features", expr(f"array({', '.join(feature_exprs)})")
    )
