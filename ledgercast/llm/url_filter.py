"""Allow and block rules for URLs, applied by a sort-merge range join.

Reversing a host's labels maps it and all its subdomains to one interval of sorted keys. Paths that share a prefix also
form an interval. URLs and interval endpoints are sorted together and matched with a sweep line, once for hosts and once
for paths. Neither side is broadcast, so the rules table can be as large as the pages table.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    encode,
    explode,
    explode_outer,
    expr,
    getbit,
    left,
    length,
    lit,
    regexp_extract,
    reverse,
    right,
    shiftright,
    spark_partition_id,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from ledgercast.llm.corpus import stored

RULE_SCHEMA = "verdict string, host string, path string"
VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so a prefix followed by it sorts after every key that starts with the prefix.
_MAX_KEY_SENTINEL = b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each page (``page_id``, ``url``).

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end of the URL, with A-Z lowercased. The path
    runs from there to ``?``, ``#`` or the end. Both are empty if the URL is null or has no ``://``. A rule
    (``verdict``, ``host``, ``path``) matches pages on its host or any subdomain whose path starts with the rule's path.
    The longest rule takes precedence, with ties broken by the longer host and then by ``block``. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    A rule without a path covers its whole host; rules with no host or an unknown verdict are ignored. Output rows are
    deduplicated by id, host and path, with a null id treated as a regular value.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}.")
    rules = rules.filter((col("host") != "") & col("verdict").isin(*VERDICTS)).select(
        _reversed_host_key(_ascii_lower(col("host"))).alias("host_key"),
        coalesce("path", lit("")).alias("path"),
        (col("verdict") == "block").alias("blocks"),
    )
    url = coalesce("url", lit(""))
    host = _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    parsed_urls = pages.select("page_id", host.alias("host"), path.alias("path"))

    host_key = _reversed_host_key(col("host"))
    host_matches = match_prefixes(
        parsed_urls,
        host_key,
        rules.select(col("host_key").alias("prefix"), lit(False).alias("blocks")),
    )
    host_matches = host_matches.select(
        *parsed_urls.columns, explode_outer("stack.length").alias("host_length")
    )

    path_key = concat_ws("#", left(host_key, coalesce("host_length", lit(0))), "path")
    path_matches = match_prefixes(
        host_matches,
        path_key,
        rules.select(concat_ws("#", "host_key", "path").alias("prefix"), "blocks"),
    )

    longest_match = try_element_at("stack", lit(-1))
    priority = struct(
        longest_match["length"].alias("length"),
        "host_length",
        longest_match["blocks"].alias("blocks"),
    )
    match_priority = when(longest_match.isNotNull(), priority)
    best_matches = path_matches.groupBy(*parsed_urls.columns).agg(
        F.max(match_priority).alias("best")
    )
    rule = concat(
        right(col("host"), col("best.host_length") - 1),
        left(col("path"), col("best.length") - col("best.host_length") - 1),
    )
    verdict = (
        when(col("best.blocks"), "block")
        .when(~col("best.blocks"), "allow")
        .otherwise(default)
    )
    return best_matches.select(
        *parsed_urls.columns, rule.alias("rule"), verdict.alias("verdict")
    )


def match_prefixes(df: DataFrame, key: Column, prefixes: DataFrame) -> DataFrame:
    """Add a ``stack`` column of the ``prefixes`` (``prefix``, ``blocks``) that match each row's key, longest last.

    Each stack frame holds the prefix's ``length`` and ``blocks`` flag. Active intervals are nested, so this pair
    identifies them uniquely and the stack can be stored as a bitset with one bit per frame. An interval's start pushes
    its frame by toggling the bit, and its end pops it. XOR is associative, so the events can be range-partitioned
    evenly, even within one skewed host, and each partition starts from the cumulative state of the preceding ones.
    """
    frame = length("prefix") * 2 + col("blocks").cast("int")
    intervals = prefixes.select("prefix", frame.alias("frame")).distinct()
    # Safe to collect: there are at most two frames per character of the longest rule.
    frames = sorted(row.frame for row in intervals.select("frame").distinct().collect())
    frame_array = lit(frames).cast("array<int>")
    bitset_cols = [f"word_{w}" for w in range(len(frames) // 64 + 1)]

    start = encode("prefix", "UTF-8")
    endpoints = intervals.select(
        explode(array(start, concat(start, lit(_MAX_KEY_SENTINEL)))).alias("at"),
        (array_position(frame_array, col("frame")) - 1).cast("int").alias("bit"),
    )
    bit_masks = [
        expr(f"IF(bit div 64 = {w}, shiftleft(1L, bit % 64), 0L)").alias(name)
        for w, name in enumerate(bitset_cols)
    ]
    events = df.select(
        encode(key, "UTF-8").alias("at"), struct(*df.columns).alias("point")
    )
    events = events.unionByName(
        endpoints.select("at", *bit_masks), allowMissingColumns=True
    )
    events = stored(
        events.repartitionByRange("at", "point").withColumn(
            "range", spark_partition_id()
        ),
        "url-events",
    )

    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    initial_state = events.groupBy("range").agg(
        *[bit_xor(name).alias(name) for name in bitset_cols]
    )
    initial_state = initial_state.select(
        "range",
        *[bit_xor(name).over(preceding_window).alias(name) for name in bitset_cols],
    )

    is_point = col("point").isNotNull()
    running_window = (
        Window.partitionBy("range")
        .orderBy("at", is_point)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bits = array(*[bit_xor(name).over(running_window) for name in bitset_cols])
    points_with_bits = (
        events.unionByName(initial_state, allowMissingColumns=True)
        .select("point", bits.alias("bits"))
        .filter(is_point)
    )

    active_frames = F.filter(
        frame_array,
        lambda _, bit: getbit(col("bits")[shiftright(bit, 6)], bit % 64) == 1,
    )
    stack = transform(
        active_frames,
        lambda f: struct(
            shiftright(f, 1).alias("length"), (f % 2 == 1).alias("blocks")
        ),
    )
    return points_with_bits.select("point.*", stack.alias("stack"))


def _reversed_host_key(host: Column) -> Column:
    """Convert ``www.example.com`` to ``com.example.www.``, so that each parent domain's key is a prefix of it."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
