"""Measure how many documents each filter removes under every possible filter order.

The ids that fail each filter are stored as sorted posting lists, partitioned by part and id range. The documents
removed by a set of filters are the union of their posting lists, regardless of order. Each range therefore computes
one union per filter subset, the sizes are summed across ranges, and the metrics for all orders derive from those sums.
"""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    from_json,
    inline,
    isnull,
    lit,
    sha2,
    sort_array,
    struct,
    unhex,
)

from tidewatt.llm.batches import iter_run_bounds
from tidewatt.llm.postings import difference, union
from tidewatt.llm.rows import deduplicate_by_key, stepwise
from tidewatt.sources.workspace import Scratch, materialize

# The report has one row per step of each permutation: 35,280 rows per part at this limit.
MAX_FILTERS = 7
DOCUMENTS_PER_RANGE = 8192
_POSTINGS_SCHEMA = "part string, first_id bigint, n_docs bigint, failing array<array<bigint>>, marked array<array<bigint>>"


def audit_filters(
    documents: DataFrame,
    filters: Mapping[str, Column],
    part: Column | str,
    copy_filter: str | None = None,
    marks: DataFrame | None = None,
    range_documents: int = DOCUMENTS_PER_RANGE,
) -> DataFrame:
    """Return counts, including zeros, per ``part``, ``filter_order`` (concatenated names) and 1-based ``step``.

    ``filters`` maps names to failure conditions. ``copy_filter`` names an extra exact-duplicate filter, which fails a
    document if a smaller ``doc_id`` in any part has the same text. ``marks`` has a ``doc_id`` and boolean columns.
    Documents are counted as ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter but already
    removed), ``unique_fails`` (failing only its filter) and ``<mark>_lost`` (marked and removed by it). ``shapley`` is
    the filter's ``removed`` summed over all orders, i.e. its Shapley value times the number of orders.

    A null text or part is treated as an empty string, and a null condition passes. Texts are never truncated. Rows with
    a null id are dropped, and the rest are deduplicated by id, keeping the greatest text. A document is marked if the
    flag is true in any of its ``marks`` rows. Other columns are ignored, and empty input produces an empty result.
    """
    names = [*filters, *([copy_filter] if copy_filter else [])]
    if not 0 < len(names) == len(set(names)) <= MAX_FILTERS:
        raise ValueError(
            f"an audit takes from 1 to {MAX_FILTERS} filters with different names"
        )
    mark_names = [] if marks is None else marks.drop("doc_id").columns
    with stepwise(documents.sparkSession) as scratch:
        doc_flags = scratch.store(
            _with_marks(
                _evaluate_filters(documents, filters, part, copy_filter, scratch), marks
            )
        )
        removal_counts = count_removed_by_subset(
            build_posting_lists(doc_flags, range_documents)
        )
        return materialize(_expand_filter_orders(removal_counts, names, mark_names))


def build_posting_lists(
    doc_flags: DataFrame, range_documents: int = DOCUMENTS_PER_RANGE
) -> DataFrame:
    """Invert the per-document ``fails`` and ``marks`` flags into posting lists of ``failing`` and ``marked`` ids.

    Each row covers ``n_docs`` documents (at most ``range_documents``) of one ``part``, starting at ``first_id``, so a
    large part is spread across many tasks.
    """

    def to_postings(rows: pa.RecordBatch, name: str) -> list:
        flags = (
            rows[name].flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
        )
        return [rows["doc_id"].to_numpy()[mask] for mask in flags.T]

    def invert_flags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        list_type = pa.list_(pa.list_(pa.int64()))
        for batch in filter(len, batches):
            for part_start, part_end in iter_run_bounds(
                batch["part"].dictionary_encode().indices.to_numpy()
            ):
                for start in range(part_start, part_end, range_documents):
                    rows = batch[start : min(start + range_documents, part_end)]
                    range_cols = {
                        "part": rows["part"][:1],
                        "first_id": rows["doc_id"][:1],
                        "n_docs": [len(rows)],
                    }
                    failing, marked = (
                        pa.array([to_postings(rows, name)], list_type)
                        for name in ("fails", "marks")
                    )
                    yield pa.record_batch(
                        range_cols | {"failing": failing, "marked": marked}
                    )

    ordered = doc_flags.repartitionByRange("part", "doc_id").sortWithinPartitions(
        "part", "doc_id"
    )
    return ordered.mapInArrow(invert_flags, _POSTINGS_SCHEMA)


def count_removed_by_subset(postings: DataFrame) -> DataFrame:
    """Count total (``n_docs``) and removed (``size``) documents per ``part`` and filter ``subset`` bitmask.

    ``mark`` 0 counts all removed documents; each higher index counts only those with the corresponding mark.
    """

    def count_removed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                [row], sizes = batch[i : i + 1].to_pylist(), []
                for subset in range(1 << len(row["failing"])):
                    removed = union(
                        [
                            ids
                            for bit, ids in enumerate(row["failing"])
                            if subset >> bit & 1
                        ]
                    )
                    sizes.append(
                        [
                            len(removed),
                            *(
                                len(ids) - len(difference(ids, removed))
                                for ids in row["marked"]
                            ),
                        ]
                    )
                yield pa.record_batch(
                    {"part": [row["part"]], "n_docs": [row["n_docs"]], "sizes": [sizes]}
                )

    by_range = postings.mapInArrow(
        count_removed, "part string, n_docs bigint, sizes array<array<bigint>>"
    )
    return (
        by_range.selectExpr("part", "n_docs", "posexplode(sizes) AS (subset, sizes)")
        .selectExpr("part", "n_docs", "subset", "posexplode(sizes) AS (mark, size)")
        .groupBy("part", "subset", "mark")
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("size").alias("size"))
    )


def _evaluate_filters(
    documents: DataFrame,
    filters: Mapping[str, Column],
    part: Column | str,
    copy_filter: str | None,
    scratch: Scratch,
) -> DataFrame:
    """Return each document's ``part`` and per-filter ``fails`` flags. Texts are read once and never shuffled."""
    filled = documents.withColumns(
        {"doc_id": col("doc_id").cast("bigint"), "text": coalesce("text", lit(""))}
    )
    doc_flags = deduplicate_by_key(filled, "doc_id", "text").select(
        "doc_id",
        concat_ws("", part).alias("part"),
        array(*(condition.eqNullSafe(True) for condition in filters.values()))
        .cast("array<boolean>")
        .alias("fails"),
        unhex(sha2("text", 256)).alias("digest"),
    )
    if not copy_filter:
        return doc_flags.drop("digest")
    doc_flags = scratch.store(doc_flags)
    # Join each text's first occurrence back by id to avoid skew from frequent digests.
    canonical_ids = (
        doc_flags.groupBy("digest").agg(F.min("doc_id").alias("first")).select("first")
    )
    joined = doc_flags.join(canonical_ids, col("doc_id") == col("first"), "left")
    return joined.select(
        "doc_id", "part", array_append("fails", isnull("first")).alias("fails")
    )


def _with_marks(doc_flags: DataFrame, marks: DataFrame | None) -> DataFrame:
    names = [] if marks is None else marks.drop("doc_id").columns
    default_marks = array_repeat(lit(False), len(names))
    if not names:
        return doc_flags.withColumn("marks", default_marks)
    mark_flags = array(
        *(bool_or(marks[name].eqNullSafe(True)) for name in names)
    ).alias("marks")
    joined = doc_flags.join(marks.groupBy("doc_id").agg(mark_flags), "doc_id", "left")
    return joined.withColumn("marks", coalesce("marks", default_marks))


def _expand_filter_orders(
    removal_counts: DataFrame, names: Sequence[str], mark_names: Sequence[str]
) -> DataFrame:
    """Build one row per step of each order, keyed by its filter's bit (``own``) and earlier filters' (``before``)."""
    bits = {name: 1 << i for i, name in enumerate(names)}
    steps = [
        {
            "filter_order": "".join(order),
            "step": i + 1,
            "own": bits[name],
            "before": sum(map(bits.get, order[:i])),
        }
        for order in permutations(names)
        for i, name in enumerate(order)
    ]
    steps_col = from_json(
        lit(json.dumps(steps)),
        "array<struct<filter_order string, step int, own int, before int>>",
    )
    sorted_sizes = sort_array(collect_list(struct("subset", "mark", "size")))["size"]
    parts = removal_counts.groupBy("part", "n_docs").agg(sorted_sizes.alias("sizes"))

    def removed_by(subset: Column, mark: int = 0) -> Column:
        return col("sizes")[subset * (1 + len(mark_names)) + mark]

    current = col("own")
    prior = col("before")
    all_filters = lit(sum(bits.values()))
    removed, *mark_counts = (
        removed_by(prior + current, i) - removed_by(prior, i)
        for i in range(1 + len(mark_names))
    )
    return parts.select("*", inline(steps_col)).select(
        "part",
        "filter_order",
        "step",
        (col("n_docs") - removed_by(prior + current)).alias("kept"),
        removed.alias("removed"),
        (removed_by(current) - removed).alias("redundant"),
        (removed_by(all_filters) - removed_by(all_filters - current)).alias(
            "unique_fails"
        ),
        *(
            count.alias(f"{name}_lost")
            for name, count in zip(mark_names, mark_counts, strict=True)
        ),
        F.sum(removed).over(Window.partitionBy("part", "own")).alias("shapley"),
    )
