"""Point-in-time URL filtering against the blocklists and allowlists in effect at fetch time.

A domain that is blocked today may have been harmless when it was crawled, and vice versa.
Timestamped list entries are converted to validity intervals, and an as-of join finds the entries in
effect for each capture. Only built-in DataFrame and SQL functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    concat_ws,
    element_at,
    expr,
    flatten,
    inline,
    least,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from playmart.functions.binding import let
from playmart.llm.as_of import as_of_join
from playmart.llm.columns import unique_column_name, with_struct_fields
from playmart.operators.groups import Groups
from playmart.operators.joins import lookup_join
from playmart.operators.sequences import with_neighbours, with_next
from playmart.session import spill

# Ordered from lowest to highest precedence, for resolving conflicting entries.
ACTIONS = ("remove", "allow", "block")

# Ignores the scheme, user info and port. Group 1 captures the host and group 2 the path.
_URL = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/\\?#]*@)?"
    r"(\[[^\]/]*\]|[^/\\?#:\s]*)(?::[^/\\?#]*)?([^?#\s]*)"
)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build ``[valid_from, valid_to)`` intervals with the ``action`` for each list and pattern.

    ``entries`` has ``list_name``, ``pattern``, ``action`` (one of ``ACTIONS``) and
    ``effective_at``. A pattern is a host with an optional path. An entry is valid until the next
    entry for the same list and pattern takes effect; ``valid_to`` is null if there is none.
    ``remove`` only closes the previous interval.

    Consecutive entries with the same action are merged, and timestamp ties are resolved by action
    precedence. Entries with a null field, an unknown action or no host are ignored.
    """
    precedence = array_position(lit(list(ACTIONS)), lower(trim("action")))
    changes = (
        entries.select(
            "list_name", "effective_at", precedence.alias("strength"), "pattern"
        )
        .withColumn(
            "pattern",
            when(_extract_host("pattern") != "", _canonicalize_url("pattern")),
        )
        .dropna()
        .where("strength > 0")
        .groupBy("list_name", "pattern", "effective_at")
        .agg(expr("max(strength) AS strength"))
    )
    histories = Groups.of(spill(changes), ["list_name", "pattern"])
    order_by = ["effective_at"]
    transitions = with_neighbours(
        histories, order_by, ["strength"], {"previous": -1}
    ).transform(lambda df: df.where("previous.strength IS DISTINCT FROM strength"))
    return (
        with_next(transitions, order_by, order_by)
        .rows()
        .select(
            "list_name",
            "pattern",
            element_at(lit(list(ACTIONS)), col("strength").cast("int")).alias("action"),
            col("effective_at").alias("valid_from"),
            col("next.effective_at").alias("valid_to"),
        )
        .where("action <> 'remove'")
    )


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the best-matching entry to each capture (``url``, ``fetched_at``).

    The entry is reported in ``list_name``, ``pattern``, ``action``, ``valid_from`` and
    ``valid_to``, which are null if no matching entry was in effect. A pattern matches its host and
    all subdomains, and its path and all subpaths, on whole labels and segments. Hosts are
    case-insensitive and paths are case-sensitive. Matches are ranked by longest host, then longest
    path, then ``block`` over ``allow``, then list name descending.

    Captures with no host or timestamp are not blocked, and empty lists block nothing. Duplicate
    rows are preserved, empty input gives empty output, and existing columns with the output names
    are overwritten.
    """
    intervals = spill(build_validity_intervals(entries))
    max_labels, max_segments = intervals.select(
        coalesce(F.max(size(_extract_host_labels("pattern"))), lit(1)),
        coalesce(F.max(size(_extract_path_segments("pattern"))), lit(0)),
    ).first()
    join_key = unique_column_name(captures, "capture")
    entry_col = unique_column_name(captures, "entry")
    keyed_captures = captures.withColumn(join_key, struct("url", "fetched_at"))
    probes = keyed_captures.select(col(join_key).alias("capture")).distinct()
    probes = probes.select(
        "capture", inline(_candidate_patterns("capture.url", max_labels, max_segments))
    )
    entry_fields = ("list_name", "pattern", "action", "valid_from", "valid_to")
    ranked_entry = struct("labels", "segments", expr("action = 'block'"), *entry_fields)
    best_matches = (
        as_of_join(probes, intervals, "pattern", "capture.fetched_at")
        .groupBy(col("capture").alias(join_key))
        .agg(F.max(ranked_entry).alias(entry_col))
    )
    decision = struct(
        col(entry_col)["action"].eqNullSafe("block").alias("blocked"),
        *(col(entry_col)[name].alias(name) for name in entry_fields),
    )
    return with_struct_fields(
        lookup_join(keyed_captures, best_matches, join_key, "left"), decision
    ).drop(join_key, entry_col)


def _extract_host(url: str) -> Column:
    return btrim(lower(regexp_extract(url, _URL, 1)), lit("."))


def _extract_host_labels(url: str) -> Column:
    return split(_extract_host(url), r"\.")


def _extract_path_segments(url: str) -> Column:
    return array_remove(split(regexp_extract(url, _URL, 2), r"[/\\]"), "")


def _canonicalize_url(url: str) -> Column:
    return concat_ws("/", _extract_host(url), _extract_path_segments(url))


def _candidate_patterns(url: str, max_labels: int, max_segments: int) -> Column:
    """Return every ``pattern`` that would match the URL, up to the given host and path depths."""

    def build_patterns(labels: Column, segments: Column) -> Column:
        def build_pattern(label_count: Column, segment_count: Column) -> Column:
            domain = array_join(F.slice(labels, -label_count, label_count), ".")
            pattern = concat_ws("/", domain, F.slice(segments, 1, segment_count))
            depths = label_count.alias("labels"), segment_count.alias("segments")
            return struct(pattern.alias("pattern"), *depths)

        label_counts = sequence(lit(1), least(size(labels), lit(max_labels)))
        segment_counts = sequence(lit(0), least(size(segments), lit(max_segments)))
        return flatten(
            transform(
                label_counts,
                lambda n: transform(segment_counts, lambda m: build_pattern(n, m)),
            )
        )

    candidates = let(
        _extract_host_labels(url),
        lambda labels: let(
            _extract_path_segments(url),
            lambda segments: build_patterns(labels, segments),
        ),
    )
    return when(_extract_host(url) != "", candidates)
