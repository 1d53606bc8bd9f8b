"""Artist recommendations using matrix factorization."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from playmart.functions.clock import epoch_ms
from playmart.functions.events import is_logged_in, is_play
from playmart.learning.factors import factorize
from playmart.operators.keys import with_dense_ids
from playmart.operators.top_products import top_k_inner_products
from playmart.session import run_concurrently, materialize
from playmart.tables import TableSpec

RECOMMENDATIONS = TableSpec(
    "artist_recommendations",
    {"user_id": "string", "rank": "int", "artist": "string", "score": "double"},
    key=("user_id", "rank"),
)

_LATENT_FACTORS = 16
_SCORE_DIGITS = 5


def recommend_artists(events_df: DataFrame, cutoff: date, k: int = 10) -> DataFrame:
    """Train on plays before ``cutoff`` and rank the top ``k`` unplayed artists for each user.

    The score is the inner product of the user and artist latent factor vectors. The result is
    the exact top ``k`` among all artists the user has not played.
    """
    play_weights_df = materialize(
        events_df.where(is_play() & is_logged_in())
        .where(f"artist IS NOT NULL AND ts < {epoch_ms(cutoff)}")
        .groupBy(expr("userid AS user_id"), "artist")
        .agg(expr("log1p(count(*)) AS weight"))
    )
    index_cols = {"user_id": "row_no", "artist": "column_no"}

    def build_index(key_col: str) -> DataFrame:
        return with_dense_ids(
            play_weights_df.select(key_col).distinct(), index_cols[key_col], [key_col]
        )

    users_df, artists_df = run_concurrently(
        events_df.sparkSession, build_index, index_cols
    )
    interactions_df = materialize(
        play_weights_df.join(users_df, "user_id")
        .join(artists_df, "artist")
        .select(*index_cols.values(), "weight")
    )
    latent_factors = factorize(
        interactions_df, _LATENT_FACTORS, sweeps=6, confidence=3.0, regularization=0.1
    )
    return (
        top_k_inner_products(*latent_factors, excluded=interactions_df, k=k)
        .join(users_df, "row_no")
        .join(artists_df, "column_no")
        .withColumn("score", F.round(col("score").cast("double"), _SCORE_DIGITS))
        .select(*RECOMMENDATIONS.columns)
    )
