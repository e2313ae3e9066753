"""Filter web captures against URL blocklists and allowlists as of each page's fetch time.

A list's history is a table of timestamped entries:

- ``list_name``;
- ``pattern``: a domain, which also matches its subdomains, and an optional path, which also matches
  its subpaths. ``example.com/ads`` matches ``www.example.com/ads/1`` but not ``/adsense``;
- ``action``: ``block``, ``allow`` or ``remove``;
- ``effective_at``: the start time, or null for no lower bound.

An entry is valid from its own timestamp (inclusive) until that of the list's next entry for the
same pattern (exclusive). Entry and capture timestamps must have the same data type.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.llm.corpus import temp_column_name
from stallbook.operators.joins import lookup
from stallbook.sources.scratch import pinned

# Actions in ascending priority, used to break ties between entries with the same timestamp.
ACTIONS = ("remove", "allow", "block")

_DAY_MICROSECONDS = 86_400_000_000
_ALWAYS, _FOREVER = -(2**62), 2**62
_LIST_ENTRY_KEY = ("list_name", "host", "path")
# Matches scheme, user info, host, port and path. Also accepts the bare domains used in lists.
_URL_PATTERN = (
    r"(?s)^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/\\?#]*@)?"
    r"(\[[0-9A-Fa-f:.]++\]|[^/\\?#:\s]++)(?::[0-9]*+)?(?=[/\\?#]|\s*+$)([^?#]*+)"
)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build the intervals during which each list blocked or allowed a ``host`` and ``path``.

    ``valid_from`` and ``valid_to`` are epoch microseconds. Entries are deduplicated, and those with
    an unparseable pattern or unknown action are dropped. A null list name becomes an empty string.
    """
    actions = F.array(*map(F.lit, ACTIONS))
    host, path = _parse_host_and_path(F.col("pattern"))
    events = pinned(
        entries.select(
            F.coalesce(F.col("list_name").cast("string"), F.lit("")).alias("list_name"),
            F.regexp_replace(host, r"^\*\.", "").alias("host"),
            path.alias("path"),
            F.coalesce(_to_epoch_micros("effective_at"), F.lit(_ALWAYS)).alias(
                "valid_from"
            ),
            F.array_position(actions, F.col("action")).cast("int").alias("strength"),
        )
        .filter((F.col("host") != "") & (F.col("strength") > 0))
        .groupBy(*_LIST_ENTRY_KEY, "valid_from")
        .agg(F.element_at(actions, F.max("strength")).alias("action"))
        .withColumn("day", _to_epoch_day("valid_from"))
    )

    # A single pattern can have a very long history, so sort entries per day to limit skew.
    cross_day_window = Window.partitionBy(*_LIST_ENTRY_KEY).orderBy("day")
    intraday_window = Window.partitionBy(*_LIST_ENTRY_KEY, "day").orderBy("valid_from")
    day_boundaries = events.groupBy(*_LIST_ENTRY_KEY, "day").agg(
        F.lead(F.min("valid_from"), default=_FOREVER)
        .over(cross_day_window)
        .alias("valid_from")
    )
    return (
        events.unionByName(day_boundaries, allowMissingColumns=True)
        .withColumn("valid_to", F.lead("valid_from").over(intraday_window))
        .filter(F.col("action").isin("block", "allow"))
        .select(*_LIST_ENTRY_KEY, "action", "valid_from", "valid_to")
    )


def with_list_verdicts(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the block or allow verdict for each capture's ``url`` as of its ``fetched_at`` time.

    Adds ``host``, ``blocked``, and the ``list_name`` and ``pattern`` of the deciding entry, if any.
    Active entries are ranked by longest domain, then longest path, then block over allow, then list
    name. Hosts are case-insensitive and paths are case-sensitive; ports, user info, query strings
    and fragments are ignored.

    Each input row is returned once, including duplicates. Rows with an unparseable URL get a null
    host and are not blocked. Rows with a null timestamp use the lists' final state. If ``entries``
    is empty, nothing is blocked. If ``captures`` is empty, so is the result.
    """
    request_col = temp_column_name()
    verdict_col = temp_column_name()
    host, path = _parse_host_and_path(F.col("url"))
    fetch_time = F.coalesce(_to_epoch_micros("fetched_at"), F.lit(_FOREVER - 1))
    keyed_captures = captures.withColumn(
        request_col,
        F.struct(host.alias("host"), path.alias("path"), fetch_time.alias("time")),
    )
    intervals = pinned(build_validity_intervals(entries))
    verdicts = pinned(
        _resolve_verdicts_as_of(
            keyed_captures.select(F.col(request_col).alias("request")), intervals
        )
    )
    joined = keyed_captures.join(
        verdicts.toDF(request_col, verdict_col), request_col, "left"
    )
    output_columns = {
        "host": F.nullif(F.col(request_col)["host"], F.lit("")),
        "blocked": F.coalesce(~F.col(verdict_col)["allows"], F.lit(False)),
        "list_name": F.col(verdict_col)["list_name"],
        "pattern": F.col(verdict_col)["pattern"],
    }
    return joined.withColumns(output_columns).drop(request_col, verdict_col)


def _resolve_verdicts_as_of(requests: DataFrame, intervals: DataFrame) -> DataFrame:
    """Find the highest-precedence active entry for each matching request with an as-of join.

    Intervals are first joined to the days on which their key was requested. Each request is then
    compared only with that day's intervals, regardless of the length of the key's history.
    """
    host, path, fetch_time = (
        F.col("request")[field] for field in ("host", "path", "time")
    )
    join_keys = ["host", "path"]
    max_labels, max_segments = intervals.agg(
        F.max(_count_parts("host", ".")), F.max(_count_parts("path", "/"))
    ).first()
    candidates = requests.withColumn(
        "host",
        F.explode(_prefixes_or_suffixes(host, ".", max_labels or 1, direction=-1)),
    ).withColumn(
        "path",
        F.explode(_prefixes_or_suffixes(path, "/", max_segments or 1, direction=1)),
    )
    probes = pinned(
        lookup(
            candidates,
            intervals.select(join_keys).distinct(),
            join_keys,
            spread_by="request",
        ).withColumn("day", _to_epoch_day(fetch_time))
    )
    daily_intervals = pinned(
        lookup(
            intervals,
            probes.select(*join_keys, "day").distinct(),
            join_keys,
            spread_by="valid_from",
        ).filter(
            F.col("day").between(_to_epoch_day("valid_from"), _to_epoch_day("valid_to"))
        )
    )
    precedence = F.struct(
        -F.length("host"),
        -F.length("path"),
        (F.col("action") == "allow").alias("allows"),
        "list_name",
        F.concat("host", "path").alias("pattern"),
    )
    return (
        lookup(probes, daily_intervals, [*join_keys, "day"], spread_by="request")
        .filter((F.col("valid_from") <= fetch_time) & (fetch_time < F.col("valid_to")))
        .groupBy("request")
        .agg(F.min(precedence).alias("verdict"))
    )


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return the host and the path without a trailing slash. Both are empty if parsing fails."""
    text = F.coalesce(url.cast("string"), F.lit(""))
    host = F.btrim(F.lower(F.regexp_extract(text, _URL_PATTERN, 1)), F.lit("."))
    path = F.replace(F.regexp_extract(text, _URL_PATTERN, 2), F.lit("\\"), F.lit("/"))
    return host, F.rtrim(path, F.lit("/ \t\r\n"))


def _prefixes_or_suffixes(
    text: Column, separator: str, max_parts: int, direction: int
) -> Column:
    """Return the prefixes with 1 to ``max_parts`` parts, or the suffixes if ``direction`` is -1."""
    return F.transform(
        F.sequence(F.lit(1), F.least(_count_parts(text, separator), F.lit(max_parts))),
        lambda count: F.call_function(
            "substring_index", text, F.lit(separator), count * direction
        ),
    )


def _count_parts(text: Column | str, separator: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(separator))) + 1


def _to_epoch_micros(column: str) -> Column:
    return F.unix_micros(F.col(column).cast("timestamp"))


def _to_epoch_day(microseconds: Column | str) -> Column:
    return F.call_function("div", microseconds, F.lit(_DAY_MICROSECONDS))
