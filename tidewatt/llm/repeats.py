"""Exact substring deduplication using a fixed-depth radix sort of suffixes.

Suffixes are sorted by their first ``window`` bytes only, so the groups that compare equal are exactly the duplicate
windows. The most significant digit is the window's anchor, which Spark's shuffle sorts by. Adjacent windows share an
anchor, so they are shuffled as a single run rather than individually. As in every later pass, a suffix with a unique
digit is pruned, so most runs are never joined to their text. The remaining digits are the raw bytes: fingerprints only
determine a window's bucket, never whether it is a duplicate.

A bucket that is too large for one task is split and sorted in parts. Each part emits its distinct windows, which are
processed again with longer anchors until no bucket needs splitting.
"""

from functools import partial, reduce
from itertools import chain, repeat

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    ceil,
    col,
    collect_list,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tidewatt.llm.expressions import let
from tidewatt.llm.rows import (
    deduplicate_by_key,
    aggregate_for_skew_join,
    stepwise,
    texts_by_id,
    broadcast_if_small,
)
from tidewatt.llm.suffix_sort import (
    MATCH_SCHEMA,
    RUN_SCHEMA,
    anchored_runs,
    sort_buckets,
)
from tidewatt.sources.workspace import Scratch, materialize

WINDOW_BYTES = 200
BUCKET_BYTES = 1 << 18


def repeated_spans(
    documents: DataFrame, window: int = WINDOW_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the sorted, maximal duplicate byte ranges ``[start, end)`` as ``spans`` for each ``doc_id`` that has any.

    A byte of the UTF-8 text is in a span if it is part of a ``window``-byte substring that also occurs elsewhere, in
    the same document or another. Occurrences may overlap, and all are reported, including the first. Null texts and
    texts shorter than the window have no spans. Rows with a null id are dropped, and the rest are deduplicated by id,
    keeping the greatest text. Long texts are never truncated. Other columns are ignored. Empty input returns an empty
    result.
    """
    if window < 1 or bucket_bytes < 8 * window:
        raise ValueError(
            "the window must be positive, and a bucket must hold at least eight windows"
        )
    segments = texts_by_id(documents).withColumn("origin", lit(0))
    anchor_lengths = chain([-(-window // 3), window - window // 12], repeat(window))
    with stepwise(documents.sparkSession) as scratch:
        duplicate_runs = []
        for seed, anchor_bytes in enumerate(anchor_lengths):
            to_runs = partial(
                anchored_runs, window=window, anchor_bytes=anchor_bytes, seed=seed
            )
            runs = _bucket_candidate_runs(
                scratch.store(segments.mapInArrow(to_runs, RUN_SCHEMA)),
                window,
                bucket_bytes,
                scratch,
            )
            buckets = (
                _with_run_text(runs, segments)
                .repartition("bucket")
                .sortWithinPartitions("bucket")
            )
            results = scratch.store(
                buckets.mapInArrow(partial(sort_buckets, window=window), MATCH_SCHEMA)
            )
            duplicate_runs.append(results.filter(isnull("text")))
            segments = results.filter(isnotnull("text")).drop("n_windows")
            if segments.isEmpty():
                break
        return materialize(
            _merge_into_spans(reduce(DataFrame.union, duplicate_runs), window)
        )


def remove_repeats(documents: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove the :func:`repeated_spans` from each document's ``text``, keeping all input columns.

    A character that is partly covered by a span is removed entirely. Texts may become empty; null texts stay null.
    """
    rows = deduplicate_by_key(documents, "doc_id", "text").select(
        "doc_id", struct("*").alias("row")
    )
    with_spans = rows.join(
        broadcast_if_small(repeated_spans(documents, window), size("spans")),
        "doc_id",
        "left",
    )
    remaining = let(
        col("row.text").cast("binary"),
        lambda data: remove_spans(data, _expand_to_utf8_boundaries(data, col("spans"))),
    )
    return with_spans.select(
        col("row").withField("text", remaining.cast("string")).alias("row")
    ).select("row.*")


def remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the sorted ``spans``. Return ``data`` unchanged if ``spans`` is null."""

    def extract_gaps(text: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(text))
        return zip_with(
            starts,
            ends,
            lambda start, end: text.substr(start + 1, greatest(end - start, lit(0))),
        )

    joined = array_join(let(data, extract_gaps).cast("array<string>"), "").cast(
        "binary"
    )
    return when(isnull(spans), data).otherwise(joined)


def _bucket_candidate_runs(
    runs: DataFrame, window: int, bucket_bytes: int, scratch: Scratch
) -> DataFrame:
    """Keep the runs whose anchor occurs more than once and assign each a sort ``bucket``, salting skewed anchors."""
    sized = runs.withColumn("n_bytes", col("n_windows") + (window - 1))
    anchor_stats = aggregate_for_skew_join(
        sized,
        "anchor",
        F.sum("n_anchors").alias("n_places"),
        ceil(F.sum("n_bytes") / bucket_bytes).alias("n_parts"),
    )
    bucket = xxhash64(
        "anchor", pmod(xxhash64("doc_id", "origin", "start"), "n_parts")
    ).alias("bucket")
    run = struct(
        "start", "n_bytes", bucket, (col("n_parts") > 1).alias("is_part")
    ).alias("run")
    return scratch.store(
        sized.join(anchor_stats.filter("n_places > 1"), "anchor").select(
            "doc_id", "origin", run
        )
    )


def _with_run_text(runs: DataFrame, segments: DataFrame) -> DataFrame:
    """Add each run's ``text`` and set ``origin`` to its byte offset in the document."""

    def extract_run(text: Column, run: Column) -> Column:
        return struct(
            (col("origin") + run["start"]).alias("origin"),
            text.substr(run["start"] + 1, run["n_bytes"]).alias("text"),
            run["bucket"].alias("bucket"),
            run["is_part"].alias("is_part"),
        )

    runs_by_segment = runs.groupBy("doc_id", "origin").agg(
        collect_list("run").alias("runs")
    )
    run_texts = let(
        col("text"), lambda text: transform("runs", lambda run: extract_run(text, run))
    )
    return segments.join(runs_by_segment, ["doc_id", "origin"]).select(
        "doc_id", inline(run_texts)
    )


def _merge_into_spans(runs: DataFrame, window: int) -> DataFrame:
    """Merge each document's adjacent or overlapping runs. A document's row count is bounded by its size in bytes."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    preceding_rows = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    intervals = runs.selectExpr(
        "doc_id", "origin AS start", f"origin + n_windows + {window - 1} AS end"
    )
    flagged = intervals.withColumn(
        "opens", col("start") > F.max("end").over(preceding_rows)
    )
    numbered = flagged.withColumn("span_no", count_if("opens").over(doc_window))
    spans = numbered.groupBy("doc_id", "span_no").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _expand_to_utf8_boundaries(data: Column, spans: Column) -> Column:
    """Expand each span to the nearest UTF-8 character boundaries."""

    def align(offset: Column, step: int) -> Column:
        def is_mid_char(pos: Column) -> Column:
            return (pos > 0) & data.substr(pos + 1, lit(1)).between(b"\x80", b"\xbf")

        return aggregate(
            array_repeat(lit(step), 3),
            offset,
            lambda acc, x: acc + x * is_mid_char(acc).cast("int"),
        )

    return transform(
        spans,
        lambda span: struct(
            align(span["start"], -1).alias("start"), align(span["end"], 1).alias("end")
        ),
    )
