"""Detect licences by matching the digest of their canonical form.

Normalisation follows the SPDX matching guidelines. It ignores case, punctuation, whitespace, comment markers, list
numbers, copyright notices and spelling variants. Any other change to the text changes the digest, so matches are exact
rather than fuzzy.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_union,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    transform,
    trim,
    when,
)

from tidewatt.llm.expressions import let
from tidewatt.llm.licence_digests import FULL_TEXT_DIGESTS
from tidewatt.llm.licence_texts import NOTICE_PREFIXES, known_names, known_texts
from tidewatt.llm.rows import deduplicate_by_key
from tidewatt.sources.workspace import materialize

# Broadcast catalogues with up to this many digests (about 100 bytes each). Larger ones use a shuffle join.
BROADCAST_DIGESTS = 500_000

# Maps spelling variants found in licence texts to their canonical spelling.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licence": "license",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "offence": "offense",
    "organisation": "organization",
    "per cent": "percent",
    "practise": "practice",
    "recognise": "recognize",
    "sub license": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

# Keywords that signal terms of use rather than a holder's name, and abbreviations that do not end a sentence.
_TERMS_OF_USE = (
    "all are cannot commercial confidential distributed except forbidden is licence licenced license licensed may must "
    "never no non noncommercial not only permission permitted prohibited proprietary redistribution released requires "
    "restricted shall subject this under unless use without"
).split()
_ABBREVIATIONS = ["al", "co", "corp", "dr", "inc", "jr", "llc", "ltd", r"\p{L}"]

# These patterns expect lowercase text with a newline before every line. A copyright notice must have a symbol or a
# year, so a wrapped sentence that happens to start a line with "copyright" is preserved. The match stops at the end of
# the sentence or where terms of use begin, leaving the rest of the line intact.
_LINE_PREFIX = r"\n[^\p{L}\p{N}\n]*?"
_NOTICE_END = rf"\n|\z|[;!]|\.(?<!\b(?:{'|'.join(_ABBREVIATIONS)})\.)\s|\b(?:{'|'.join(_TERMS_OF_USE)})\b"
_NOTICE = rf"{_LINE_PREFIX}(?:copyright:? *(?:\(c\)|©|\d{{4}}|[<\[{{]y)|©|\(c\) *\d{{4}})(?>[^\n]*?(?={_NOTICE_END}))"
_RESERVED = "all rights reserved"
_RESERVATION = rf"[^\p{{L}}\p{{N}}]*+{_RESERVED}"
_LIST_NUMBER = rf"{_LINE_PREFIX}(?:\d{{1,2}}[.)]|(?:[a-z]|[ivx]{{2,4}})\))[ \t]"


def canonical_text(text: Column) -> Column:
    """Normalise text to its canonical form: words separated by single spaces. Null becomes an empty string."""
    return _normalise_spelling(
        _collapse_whitespace(_clean_lines(_lowercase_lines(text)))
    )


def builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Build the default licence catalogue.

    It holds the ``text`` of common short licences, standard headers and one-line notices, and the ``digest`` of long
    licences.
    """

    def to_dataframe(pairs: Iterable[tuple[str, str]]) -> DataFrame:
        licence_ids, texts = zip(*pairs, strict=True)
        entries = arrays_zip(
            lit(list(licence_ids)).alias("license_id"), lit(list(texts)).alias("text")
        )
        return spark.range(1, numPartitions=1).select(inline(entries))

    notices = transform(
        lit(NOTICE_PREFIXES), lambda prefix: concat_ws(" ", prefix, "text")
    )
    texts = to_dataframe(known_texts()).union(
        to_dataframe(known_names()).select("license_id", explode(notices))
    )
    return texts.unionByName(
        to_dataframe(FULL_TEXT_DIGESTS).toDF("license_id", "digest"),
        allowMissingColumns=True,
    )


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalogue from a folder with one ``<license_id>.txt`` per licence, the layout of the SPDX list."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    licence_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(licence_id.alias("license_id"), col("value").alias("text"))


def scan_licences(
    documents: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, canonical ``digest``, ``license_id``, ``licenses`` and ``has_license``.

    ``license_id`` is the licence that matches the full text (the first by name if several do), or null. ``licenses``
    is the sorted list of licences that match the full text or any whole paragraph or line. "All rights reserved"
    directly after a copyright notice is common even above a licence, so it is listed only when nothing else matches.
    Texts are never truncated; null and empty texts get the digest of the empty string and no licence. Each
    ``catalogue`` row has a ``license_id`` and either a ``text`` or its ``digest``.

    Rows with a null id are dropped, and the rest are deduplicated by id, keeping the greatest text. Other columns are
    ignored. Empty input produces an empty result.
    """
    entries = (
        builtin_catalogue(documents.sparkSession) if catalogue is None else catalogue
    )
    canonical = canonical_text(col("text") if "text" in entries.columns else lit(""))
    digest = coalesce(
        sha2(nullif(canonical, lit("")), 256), *({"digest"} & set(entries.columns))
    )
    lookup = materialize(
        entries.select("license_id", digest.alias("digest")).distinct()
    ).dropna()
    if lookup.count() <= BROADCAST_DIGESTS:
        lookup = broadcast(lookup)

    texts = deduplicate_by_key(documents.select("doc_id", "text"), "doc_id", "text")
    segments = texts.select(
        "doc_id",
        posexplode(let(_lowercase_lines(col("text")), _canonical_segments)).alias(
            "unit_no", "form"
        ),
    )
    digests = segments.select("doc_id", "unit_no", sha2("form", 256).alias("digest"))
    is_full_text = col("unit_no") == 1
    is_rights_reserved = col("unit_no") == 0
    declared_licences = sort_array(
        collect_set(when(~is_rights_reserved, col("license_id")))
    )
    matches = digests.join(lookup, "digest", "left").filter(
        is_full_text | isnotnull("license_id")
    )
    return matches.groupBy("doc_id").agg(
        F.min(when(is_full_text, col("digest"))).alias("digest"),
        F.min(when(is_full_text, col("license_id"))).alias("license_id"),
        when(size(declared_licences) > 0, declared_licences)
        .otherwise(sort_array(collect_set("license_id")))
        .alias("licenses"),
        (count("license_id") > 0).alias("has_license"),
    )


def _lowercase_lines(text: Column) -> Column:
    return concat(lit("\n"), F.lower(coalesce(text, lit(""))))


def _clean_lines(lower: Column) -> Column:
    """Strip copyright notices, list numbers and punctuation, preserving line breaks."""
    stripped = regexp_replace(
        regexp_replace(lower, f"{_NOTICE}(?:{_RESERVATION})?", "\n"), _LIST_NUMBER, "\n"
    )
    return regexp_replace(
        replace(stripped, lit(" & "), lit(" and ")), r"[^\p{L}\p{N}\n ]+", " "
    )


def _collapse_whitespace(lines: Column) -> Column:
    return trim(regexp_replace(replace(lines, lit("\n"), lit(" ")), "  +", " "))


def _normalise_spelling(form: Column) -> Column:
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        form = replace(form, lit(variant), lit(canonical))
    return form


def _canonical_segments(lower: Column) -> Column:
    """Split text into an array of canonical segments.

    Index 0 is "all rights reserved" if that phrase follows a copyright notice, and empty otherwise. Index 1 is the
    full text, followed by its distinct paragraphs and lines.
    """

    def build_segments(lines: Column) -> Column:
        paragraphs = transform(
            split(array_join(lines, "\n"), "\n\n+"), _collapse_whitespace
        )
        full_text = array_join(array_remove(lines, ""), " ")
        return array_union(
            array(full_text), array_remove(concat(paragraphs, lines), "")
        )

    rights_reserved = when(
        lower.contains(_RESERVED) & lower.rlike(_NOTICE + _RESERVATION), _RESERVED
    ).otherwise("")
    segments = let(
        transform(split(_clean_lines(lower), "\n"), _collapse_whitespace),
        build_segments,
    )
    return concat(array(rights_reserved), transform(segments, _normalise_spelling))
