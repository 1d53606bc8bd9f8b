"""Artist relationships based on shared names, session co-occurrence and play transitions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playmart.functions.events import SESSION_KEY, in_session, is_play
from playmart.operators import graph
from playmart.operators.cooccurrence import SMALL_BASKET_ROWS, top_cooccurring_items
from playmart.operators.groups import Groups
from playmart.operators.joins import lookup_join
from playmart.operators.sequences import with_next
from playmart.session import materialize


def find_related_artists(events: DataFrame, k: int = 5) -> DataFrame:
    """Return each artist's top ``k`` artists by session co-occurrence; exact for any session size.

    ``overlap`` is the Jaccard similarity: shared sessions divided by sessions with either artist.
    """
    plays = _filter_session_plays(events).selectExpr(*SESSION_KEY, "artist AS item")
    baskets = Groups.of(plays, SESSION_KEY, SMALL_BASKET_ROWS)
    session_counts = baskets.distinct().rows().groupBy("item").count()
    top_pairs = top_cooccurring_items(baskets, k).join(session_counts, "item")
    return lookup_join(
        top_pairs, session_counts.toDF("partner", "partner_count"), "partner"
    ).selectExpr(
        "item AS artist",
        "rank",
        "partner AS related_artist",
        "shared AS shared_sessions",
        "shared / (count + partner_count - shared) AS overlap",
    )


def group_artist_ids_by_name(records: DataFrame) -> DataFrame:
    """Group artist ids into connected components, linked directly or transitively by shared names.

    Reports keyed by name conflate the totals within a group. Each id is linked only to the minimum
    id with the same name, so a widely shared name produces one edge per id instead of one per pair.
    """
    artist_names = materialize(
        records.where("artist_id IS NOT NULL")
        .selectExpr("artist_id", "nullif(artist_name, '') AS name")
        .distinct()
    )
    min_ids = artist_names.groupBy("name").agg(expr("min(artist_id) AS dst"))
    edges = lookup_join(artist_names, min_ids, "name").selectExpr(
        "artist_id AS src", "dst"
    )
    components = graph.connected_components(edges).toDF("artist_id", "component")
    grouped = lookup_join(artist_names, components, "artist_id", "left").selectExpr(
        "artist_id", "name", "nvl(component, artist_id) AS group_id"
    )
    group_stats = grouped.groupBy("group_id").agg(
        expr("count(DISTINCT artist_id) AS group_size"),
        expr("count(DISTINCT name) AS name_count"),
    )
    members = grouped.select("artist_id", "group_id").distinct()
    return lookup_join(members, group_stats, "group_id").select(
        "artist_id", "group_id", "group_size", "name_count"
    )


def compute_artist_pagerank(events: DataFrame) -> DataFrame:
    """Rank artists by PageRank over artist-to-artist transitions within sessions.

    Duplicate plays are adjacent and share an artist, so they add no edge weight. Only large
    sessions are deduplicated, as they may contain enough duplicates to justify the cost.
    """
    order_cols = ["ts", "iteminsession", "artist"]
    sessions = Groups.of(
        _filter_session_plays(events).select(*SESSION_KEY, *order_cols), SESSION_KEY
    )
    sessions = sessions.transform(lambda df: df, for_large=lambda df: df.distinct())
    edges = (
        with_next(sessions, order_cols, ["artist"])
        .rows()
        .selectExpr("artist AS src", "nvl(next.artist, artist) AS dst")
        .groupBy("src", "dst")
        .agg(expr("count_if(src <> dst) AS weight"))
    )
    return graph.pagerank(edges).withColumnRenamed("node", "artist")


def _filter_session_plays(events: DataFrame) -> DataFrame:
    return events.where(is_play() & in_session()).where("artist IS NOT NULL")
