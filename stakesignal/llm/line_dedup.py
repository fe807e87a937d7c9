"""Deduplicate repeated runs of lines using a suffix array over line ids.

A repeated run cannot contain a unique line, so only the *segments* of repeated lines between unique
lines are sorted. In suffix order, the occurrences of a run are adjacent and form an *LCP interval*,
in which the longest common prefix (LCP) is at least the run length. The first occurrence in each
interval is kept. Intervals nest, so it is enough to visit those of the shortest qualifying runs
that start or end at each line: these overlap to form the maximal runs.

A line that is too short for a run may repeat by chance, so it only counts as boilerplate if it is frequent.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakesignal.llm.corpus import row_key, text_or_empty
from stakesignal.llm.suffix_array import SuffixArray, sort_suffixes
from stakesignal.operators.joins import lookup_join, skew_join
from stakesignal.operators.lineage import materialize, release
from stakesignal.operators.ordering import with_running_aggregates

MIN_CHARS = 50
MIN_LINES = 1
BOILERPLATE_COPIES = 20

_PADDING = " \t\r\v\f"


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_lines: int = MIN_LINES,
    min_copies: int | None = None,
) -> DataFrame:
    """Remove duplicate runs of lines from each document.

    Returns one row per document: ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and ``removed_runs``.

    A run is removed if it has at least ``min_lines`` lines and ``min_chars`` characters, including
    newlines, and also occurs earlier: under a smaller ``doc_id``, or earlier in the same text without
    overlapping its first occurrence. Lines are split on line feeds and trimmed before comparison.
    ``removed_runs`` holds zero-based (``start``, ``end``) line ranges with an exclusive end. If
    ``min_copies`` is set, a non-blank line that occurs at least that often counts as a run regardless
    of its length. The first occurrence of every line is kept.

    Null and empty texts are returned unchanged, and long texts are searched in full. Null ids sort
    last, and ties on id are broken by a hash of the text. Rows with the same id and text are treated as
    one document and get the same result. Other columns are ignored, and empty input returns no rows.
    """
    removals = repeated_lines(docs, min_chars, min_lines, min_copies)
    joined = lookup_join(
        docs.select(row_key(), "text"), removals, ["row_key"], "left"
    ).select(
        "row_key.doc_id",
        "text",
        _split_lines().alias("lines"),
        F.coalesce("removed", F.array()).alias("removed"),
    )
    kept_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), removed), line -> lines[line])"
    next_lines_sql = "transform(removed, line -> line + 1)"
    run_bounds_sql = f"array_except(removed, {next_lines_sql}), array_except({next_lines_sql}, removed)"
    return joined.selectExpr(
        "doc_id",
        f"IF(size(removed) = 0, text, array_join({kept_lines_sql}, chr(10))) AS text",
        "bigint(IF(text <> '', size(lines), 0)) AS n_lines",
        "bigint(size(removed)) AS n_removed",
        f"zip_with({run_bounds_sql}, (head, past) -> named_struct('start', head, 'end', past)) AS removed_runs",
    )


def repeated_lines(
    docs: DataFrame, min_chars: int, min_lines: int, min_copies: int | None = None
) -> DataFrame:
    """Return a materialized DataFrame of each affected ``row_key`` and its sorted ``removed`` line numbers."""
    if min_chars < 2 or min_lines < 1:
        raise ValueError("a run needs at least one line and two characters")
    lines = materialize(_hash_lines(docs))
    repeated = materialize(_filter_repeated_lines(lines))
    release(lines)
    suffixes = materialize(_candidate_suffixes(repeated, min_chars, min_lines))
    suffix_array = sort_suffixes(suffixes)
    run_starts = suffixes.filter("shortest IS NOT NULL").withColumn(
        "place", F.struct("row_key", "line")
    )
    run_starts = materialize(
        run_starts.drop("row_key", "line").join(
            suffix_array.ranks(), ["position", "length"]
        )
    )
    occurrences = skew_join(
        run_starts.select("rank", "place"),
        _first_occurrences(run_starts, suffix_array),
        ["rank"],
    )
    duplicates = occurrences.filter(
        "place.row_key <> earliest.row_key OR place.line >= earliest.line + run_lines"
    )
    to_remove = duplicates.selectExpr(
        "place.row_key",
        "explode(sequence(place.line, place.line + run_lines - 1)) AS line",
    )
    if min_copies is not None:
        to_remove = to_remove.union(_find_boilerplate_duplicates(repeated, min_copies))
    removals = materialize(
        to_remove.groupBy("row_key").agg(
            F.sort_array(F.collect_set("line")).alias("removed")
        )
    )
    release(repeated, suffixes, run_starts, *suffix_array.levels)
    return removals


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Compute a 96-bit digest and a length for each line. Lines of the same document get consecutive positions."""
    lines = docs.select(row_key(), "text").select(
        "row_key", F.posexplode(_split_lines()).alias("line", "content")
    )
    return lines.withColumn("content", F.btrim("content", F.lit(_PADDING))).selectExpr(
        "monotonically_increasing_id() AS position",
        "row_key",
        "line",
        "xxhash64(content) AS digest",
        "hash(content) AS second_digest",
        "length(content) + 1 AS chars",
    )


def _filter_repeated_lines(lines: DataFrame) -> DataFrame:
    """Keep lines that occur more than once, adding their count (``copies``) and minimum position as an id (``symbol``)."""
    digest_cols = ["digest", "second_digest"]
    line_ids = lines.groupBy(digest_cols).agg(
        F.min("position").alias("symbol"), F.count("*").alias("copies")
    )
    return lookup_join(
        lines, materialize(line_ids.filter("copies > 1")), digest_cols
    ).drop(*digest_cols)


def _find_boilerplate_duplicates(lines: DataFrame, min_copies: int) -> DataFrame:
    """Return ``row_key`` and ``line`` for all but the first occurrence of each frequent line. Duplicate rows count once."""
    frequent = lines.filter((F.col("copies") >= min_copies) & (F.col("chars") > 1))
    locations = frequent.select("symbol", F.struct("row_key", "line").alias("place"))
    counts = (
        locations.distinct()
        .groupBy("symbol")
        .agg(F.min("place").alias("earliest"), F.count("*").alias("copies"))
    )
    occurrences = lookup_join(
        locations, materialize(counts.filter(F.col("copies") >= min_copies)), ["symbol"]
    )
    return occurrences.filter("place <> earliest").select("place.row_key", "place.line")


def _candidate_suffixes(lines: DataFrame, min_chars: int, min_lines: int) -> DataFrame:
    """Return the suffixes of segments that are long enough to contain a qualifying run.

    Candidate runs at a suffix have between ``shortest`` and ``longest`` lines. Any longer run is
    covered by these together with the runs of the next suffix.
    """
    lines = lines.withColumn("top", F.expr("position - line"))
    doc_window = Window.partitionBy("top").orderBy("position")
    lines = lines.withColumns(
        {
            "stretch": F.col("position") - F.row_number().over(doc_window),
            "chars_before": F.sum("chars").over(doc_window) - F.col("chars"),
        }
    )
    segment_window = Window.partitionBy("top", "stretch").orderBy("chars_before")
    full_segment = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_stats = lines.withColumns(
        {
            "usable": (F.sum("chars").over(full_segment) >= min_chars)
            & (F.count("*").over(full_segment) >= min_lines),
            "length": F.max("line").over(full_segment) - F.col("line") + 1,
            "chars_left": F.max(F.expr("chars_before + chars")).over(full_segment)
            - F.col("chars_before"),
            "needed": F.greatest(
                F.count("*").over(segment_window.rangeBetween(0, min_chars - 1)),
                F.lit(min_lines),
            ),
        }
    )
    shortest = F.expr(
        f"IF(chars_left >= {min_chars} AND length >= needed, int(needed), NULL)"
    )
    return (
        with_stats.withColumn("shortest", shortest)
        .withColumn(
            "longest",
            F.greatest(
                "shortest",
                F.coalesce(F.lead("shortest").over(segment_window), "length"),
            ),
        )
        .filter("usable")
        .select(
            "position", "symbol", "length", "row_key", "line", "shortest", "longest"
        )
    )


def _first_occurrences(run_starts: DataFrame, suffix_array: SuffixArray) -> DataFrame:
    """Return the ``earliest`` location in the LCP interval of each ``rank`` and candidate run length (``run_lines``)."""
    rank_groups = materialize(
        run_starts.groupBy("rank", "symbol", "length", "shortest", "longest").agg(
            F.count("*").alias("size"),
            F.min("position").alias("position"),
            F.min("place").alias("place"),
        )
    )
    previous = rank_groups.selectExpr(
        "rank + size AS rank", "symbol", "struct(position, length) AS a"
    )
    current = rank_groups.selectExpr("rank", "symbol", "struct(position, length) AS b")
    adjacent_pairs = lookup_join(current, previous, ["rank", "symbol"])
    lcp_lengths = materialize(
        suffix_array.common_prefixes(adjacent_pairs.drop("symbol")).select(
            "rank", "lcp"
        )
    )
    boundaries = (
        lookup_join(rank_groups, lcp_lengths, ["rank"], "left")
        .withColumn("run_lines", F.explode(F.sequence("shortest", "longest")))
        .selectExpr(
            "rank",
            "symbol",
            "run_lines",
            "place",
            "IF(lcp >= run_lines, NULL, rank) AS opened",
        )
    )
    intervals = materialize(
        with_running_aggregates(
            boundaries,
            ["symbol", "run_lines"],
            "rank",
            suffix_array.block_width,
            {"opened": F.max},
        )
    )
    earliest = intervals.groupBy("opened", "run_lines").agg(
        F.min("place").alias("earliest")
    )
    return skew_join(intervals, earliest, ["opened", "run_lines"]).select(
        "rank", "run_lines", "earliest"
    )
