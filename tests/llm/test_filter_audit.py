"""Test the filter audit against a reference that applies the filters sequentially in every order."""

import re
from collections import Counter
from itertools import permutations

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, length, lit, when

from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    get_texts_by_id,
    split_words,
)
from tests.support import create_df
from tidewatt.llm import queries
from tidewatt.llm.filter_audit import audit_filters, build_posting_lists
from tidewatt.llm.postings import difference, galloping_search, union

ID_LISTS = st.sets(st.integers(-40, 40)).map(sorted)


def reference_audit(
    group_by_id: dict[int, str], failures: dict[str, set], label_sets: list[set]
) -> list[tuple]:
    rows = []
    for group in set(group_by_id.values()):
        doc_ids = {
            doc_id for doc_id, doc_group in group_by_id.items() if doc_group == group
        }
        steps, totals = [], Counter()
        for order in permutations(failures):
            remaining = set(doc_ids)
            for step, name in enumerate(order, 1):
                failed = failures[name] & doc_ids
                other_failures = (
                    failures[other] for other in failures if other != name
                )
                removed, remaining = remaining & failed, remaining - failed
                totals[name] += len(removed)
                id_sets = [
                    remaining,
                    removed,
                    failed - removed,
                    failed.difference(*other_failures),
                    *(removed & ids for ids in label_sets),
                ]
                steps.append((name, (group, "".join(order), step, *map(len, id_sets))))
        rows += [(*row, totals[name]) for name, row in steps]
    return sorted(rows)


def find_duplicate_ids(texts: dict[int, str]) -> set[int]:
    return (
        texts.keys()
        - {texts[doc_id]: doc_id for doc_id in sorted(texts, reverse=True)}.values()
    )


@given(st.lists(ID_LISTS, max_size=6), ID_LISTS)
def test_posting_list_merges_match_set_operations(posting_lists, ids):
    assert union(posting_lists) == sorted(set().union(*posting_lists))
    assert difference(ids, union(posting_lists)) == sorted(
        set(ids).difference(*posting_lists)
    )


def test_galloping_search_skips_large_ranges():
    assert galloping_search(range(10**15), 10**14, 5) == 10**14
    assert difference([-1, 7, 10**14, 10**16], range(10**15)) == [-1, 10**16]


def test_job_matches_reference_on_sample_data(spark, data_dir):
    input_dir = data_dir / "sf0.01"
    documents, labels = (
        pq.read_table(input_dir / f"{name}.parquet").to_pylist()
        for name in ("documents", "labels")
    )
    texts = {row["doc_id"]: row["text"] or "" for row in documents}
    rules = {
        "A": lambda text: len(split_words(text)) < 200,
        "B": lambda text: 100 * len(set(split_words(text)))
        < 50 * len(split_words(text)),
        "C": lambda text: 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": lambda text: re.search("[#$%&*|]", text),
    }
    failures = {
        name: {doc_id for doc_id, text in texts.items() if rule(text)}
        for name, rule in rules.items()
    }
    label_sets = [
        {row["doc_id"] for row in labels if row[name] == 1}
        for name in ("quality", "toxic")
    ]
    group_by_id = {row["doc_id"]: row["lang"] or "" for row in documents}
    actual = queries.filter_interactions(spark, str(input_dir)).collect()
    assert sorted(map(tuple, actual)) == reference_audit(
        group_by_id, failures | {"E": find_duplicate_ids(texts)}, label_sets
    )


def test_handles_edge_case_rows_across_many_id_ranges(spark):
    rows = [
        *edge_case_rows(),
        *(
            (i, generate_text(i % 9, i % 31), "hot" if i % 4 else None)
            for i in range(200)
        ),
    ]
    labels = [
        (None, True),
        (-5, True),
        (3, None),
        (4, False),
        (4, True),
        (4, True),
        (999, True),
    ]
    filters = {
        "s": length("text") < 60,
        "k": when(col("source") != "a", col("text").contains("ka")),
    }
    labels_df = create_df(spark, labels, "doc_id bigint, kept boolean")
    result_df = audit_filters(
        create_documents_df(spark, rows),
        filters,
        "source",
        "c",
        labels_df,
        range_documents=7,
    )

    texts = get_texts_by_id(rows)
    sources = {row[0]: row[2] for row in rows}
    failures = {
        "s": {doc_id for doc_id, text in texts.items() if len(text) < 60},
        "k": {
            doc_id
            for doc_id, text in texts.items()
            if sources[doc_id] not in (None, "a") and "ka" in text
        },
        "c": find_duplicate_ids(texts),
    }
    group_by_id = {doc_id: sources[doc_id] or "" for doc_id in texts}
    assert sorted(map(tuple, result_df.collect())) == reference_audit(
        group_by_id, failures, [{-5, 4}]
    )
    assert result_df.columns[-2:] == ["kept_lost", "shapley"]


def test_splits_large_group_into_disjoint_ranges(spark):
    filter_results_df = spark.range(1000).selectExpr(
        "'one' AS part",
        "id AS doc_id",
        "array(id % 3 = 0) AS fails",
        "array(true) AS marks",
    )
    ranges = sorted(
        build_posting_lists(filter_results_df, 64).collect(),
        key=lambda row: row.first_id,
    )
    assert max(row.n_docs for row in ranges) == 64
    assert [doc_id for row in ranges for doc_id in row.failing[0]] == list(
        range(0, 1000, 3)
    )


def test_empty_input_single_filter_and_duplicate_filter_names(spark):
    filters = {"short": length("text") < 2}
    assert (
        audit_filters(create_documents_df(spark, []), filters, "source", "copy").count()
        == 0
    )
    documents_df = create_documents_df(
        spark, [(1, "", "a"), (2, None, "a"), (3, "long", "a")]
    )
    assert audit_filters(documents_df, filters, lit(7)).collect() == [
        ("7", "short", 1, 1, 2, 0, 2, 2)
    ]
    assert audit_filters(documents_df, {}, "source", "copy").collect() == [
        ("a", "copy", 1, 2, 1, 0, 1, 1)
    ]
    with pytest.raises(ValueError, match="different names"):
        audit_filters(documents_df, filters, "source", "short")
