"""Infer a site's route templates, such as `/orders/{number}/items?page`, from its request paths."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    when,
)

from lakewarden.functions import kinds
from lakewarden.sources.scratch import stored

_VARIABLE_PLACEHOLDER = "{name}"
_POSITION_KEY = ["root", "depth", "position", "build"]
_WORD_PATTERN = r"[\p{L}\d]++"
_NUMERIC_ID_PATTERN = r"/\d++(?=/|\z)"
# Require a digit or a file extension, so that a word such as "facade" is not mistaken for a hex id.
_HEX_ID_PATTERN = r"/(?=[a-fA-F-]*+[\d.])[\p{XDigit}-]{6,}+(?=[./]|\z)"


def route_templates(
    events: DataFrame,
    min_clients: int = 3,
    rare_share: float = 0.1,
    literal_share: float = 0.25,
) -> DataFrame:
    """Return one row per inferred template, with traffic statistics and an `is_known` flag.

    Numbers and long hex ids are always treated as variables. Other segments are grouped by position: the
    same first segment, path depth, index and token pattern (such as two hyphenated words). Inference uses
    only successful requests, and each client has one vote per position, split evenly among the values it
    requested. A position with at least `min_clients` clients is variable if at least half the votes go to
    values with less than `rare_share` each. Values with at least `literal_share` remain literals.
    All requests, including failed ones, are then mapped to templates. Query parameters keep only their names.

    A template is known once at least `min_clients` source IPs have received a non-error response from it.
    Counting IPs rather than requests prevents one persistent scanner from creating or collapsing a route.
    """
    path = col("http_path")
    requests = events.where(kinds.is_web_request() & path.isNotNull())
    visits = requests.groupBy(
        _normalise_path(path).alias("shape"),
        _query_param_names(path).alias("query"),
        "src_ip",
    ).agg(
        count("*").alias("requests"),
        count_if(kinds.is_web_error()).alias("errors"),
        bool_or(col("http_status") < 400).alias("served"),
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
        F.min(path).alias("example_path"),
    )
    visits = stored(visits, "route-visits")
    served_paths = visits.where("served").select("shape", "src_ip")
    routes = _assign_routes(
        visits.select("shape").distinct(),
        _find_variable_positions(served_paths, min_clients, rare_share, literal_share),
    )
    return (
        visits.join(stored(routes, "routes"), "shape")
        .groupBy(concat("route", "query").alias("template"))
        .agg(
            F.sum("requests").alias("requests"),
            count_distinct("src_ip").alias("clients"),
            (F.sum("errors") / F.sum("requests")).alias("error_share"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min("example_path").alias("example_path"),
            (count_distinct(when(col("served"), col("src_ip"))) >= min_clients).alias(
                "is_known"
            ),
        )
    )


def _normalise_path(path: Column) -> Column:
    """Strip the query string and replace ids with placeholders, preserving file extensions."""
    route = substring_index(path, "?", 1)
    return regexp_replace(
        regexp_replace(route, _NUMERIC_ID_PATTERN, "/{number}"),
        _HEX_ID_PATTERN,
        "/{id}",
    )


def _query_param_names(path: Column) -> Column:
    query = regexp_extract(path, r"(?s)\?(.*)", 1)
    names = sort_array(
        array_distinct(regexp_extract_all(query, lit(r"(?:^|&)([^&=]++)"), 1))
    )
    return when(size(names) > 0, concat(lit("?"), array_join(names, "&"))).otherwise("")


def _explode_segments(df: DataFrame) -> DataFrame:
    """Explode each normalised path (`shape`) into one row per `segment`, with its position key columns."""
    parts = split("shape", "/")
    root = substring_index("shape", "/", 2).alias("root")
    depth = size(parts).alias("depth")
    segments = df.select(
        "*", root, depth, posexplode(parts).alias("position", "segment")
    )
    return segments.withColumn("build", regexp_replace("segment", _WORD_PATTERN, "w"))


def _find_variable_positions(
    served_paths: DataFrame, min_clients: int, rare_share: float, literal_share: float
) -> DataFrame:
    """Find the variable path positions, listing in `fixed` the values that remain literals at each.

    The first segment is never variable, so unexpected top-level paths stay visible.
    """
    segments = (
        _explode_segments(served_paths)
        .where(col("position") > 1)
        .select(*_POSITION_KEY, "segment", "src_ip")
        .distinct()
    )
    segments = stored(segments, "route-segments")
    client_weights = stored(
        segments.groupBy(*_POSITION_KEY, "src_ip").agg((1 / count("*")).alias("vote")),
        "route-voters",
    )
    positions = (
        client_weights.groupBy(*_POSITION_KEY)
        .agg(count("*").alias("voters"))
        .where(col("voters") >= min_clients)
    )
    votes = (
        segments.join(client_weights, [*_POSITION_KEY, "src_ip"])
        .groupBy(*_POSITION_KEY, "segment")
        .agg(F.sum("vote").alias("votes"))
    )
    # Round so that floating-point summation order cannot push a share across a threshold.
    share = F.round(col("votes") / col("voters"), 9)
    return (
        votes.join(stored(positions, "route-places"), _POSITION_KEY)
        .groupBy(*_POSITION_KEY)
        .agg(
            F.sum(when(share < rare_share, col("votes") / col("voters"))).alias(
                "minor"
            ),
            collect_list(when(share >= literal_share, col("segment"))).alias("fixed"),
        )
        .where(F.round("minor", 9) >= 0.5)
    )


def _assign_routes(paths: DataFrame, variable_positions: DataFrame) -> DataFrame:
    """Map each normalised path to its `route` by replacing variable segments with a placeholder."""
    text = when(
        ~array_contains("fixed", col("segment")), _VARIABLE_PLACEHOLDER
    ).otherwise(col("segment"))
    sorted_segments = sort_array(collect_list(struct("position", text.alias("text"))))
    segments = _explode_segments(paths).join(
        stored(variable_positions, "route-variables"), _POSITION_KEY, "left"
    )
    return segments.groupBy("shape").agg(
        array_join(sorted_segments.text, "/").alias("route")
    )
