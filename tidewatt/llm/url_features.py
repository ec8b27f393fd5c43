"""Column expressions for parsing URLs and extracting their lexical features."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    coalesce,
    conv,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    rpad,
    split,
    split_part,
    startswith,
    substring_index,
    transform,
    when,
)

from tidewatt.llm.expressions import let, lower_ascii, count_occurrences

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def url_parts(url: Column) -> dict[str, Column]:
    """Extract the lowercased ``host``, the ``path`` and the ``query``. All are empty if the URL is null or lacks ``://``."""
    host, path, query = (
        regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    return {"host": lower_ascii(host), "path": path, "query": query}


def url_suffixes(host: Column, path: Column) -> dict[str, Column]:
    """Return the suffixes used as grouping keys: the top-level domain, last three host labels and file extension."""
    file_name = substring_index(path, "/", -1)
    return {
        "top_domain": substring_index(host, ".", -1),
        "site": substring_index(host, ".", -3),
        "extension": when(
            file_name.contains("."), substring_index(file_name, ".", -1)
        ).otherwise(""),
    }


def lexical_features(
    url: Column, host: Column, path: Column, query: Column
) -> dict[str, Column]:
    """Return the numeric lexical features of a non-null URL. The features are never null."""
    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": count_occurrences(host, "."),
        "path_depth": regexp_count(path, lit("[^/]+")),
        "host_hyphens": count_occurrences(host, "-"),
        "digit_ratio": _digit_ratio(url),
        "host_digit_ratio": _digit_ratio(host),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "n_parameters": regexp_count(query, lit("[^&;]+")),
        "n_escapes": count_occurrences(url, "%"),
        "is_secure": startswith(lower_ascii(left(url, lit(6))), lit("https:")).cast(
            "int"
        ),
        "section": _leading_bytes(split_part(path, lit("/"), lit(2))),
        "subsection": _leading_bytes(split_part(path, lit("/"), lit(3))),
    }


def _digit_ratio(text: Column) -> Column:
    return regexp_count(text, lit("[0-9]")) / greatest(length(text), lit(1))


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of the characters, in bits."""

    def compute_entropy(value: Column) -> Column:
        distinct_chars = array_remove(array_distinct(split(value, "")), "")
        probabilities = transform(
            distinct_chars, lambda char: count_occurrences(value, char) / length(value)
        )
        return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))

    return let(text, compute_entropy)


def _leading_bytes(segment: Column) -> Column:
    """Encode the first two bytes of a path segment as an integer, so that a tree can split segments alphabetically."""
    return conv(rpad(F.hex(left(segment, lit(2))), 4, "0"), 16, 10).cast("int")
