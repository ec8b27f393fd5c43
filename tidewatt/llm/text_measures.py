"""Column expressions for text statistics. All are computed per row, without a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    get,
    least,
    lit,
    regexp_count,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tidewatt.llm.expressions import WORD_PATTERN, index_range, let, words

REPEAT_WINDOW = 5
# Sentence-ending punctuation in Latin, East Asian, Indic and Arabic scripts.
_SENTENCE_TERMINATORS = ".!?…。！？।؟"
# Matched against the reversed line: optional closing brackets, quotes and whitespace, then a sentence terminator.
_TERMINAL_PUNCTUATION_PATTERN = rf"^[\p{{Pe}}\p{{Pf}}\"'\s]*+[{_SENTENCE_TERMINATORS}]"


def compute_text_stats(text: Column) -> Column:
    """Return a struct of counts over the full text. All counts are zero for null text.

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (code points in words)
    - ``n_symbols``: characters among ``#*$%&|<>``
    - ``n_letters``, ``n_capitals`` and ``n_stops`` (sentence terminators)
    - ``n_letterless_words``: words without a letter
    - ``n_lines``: lines containing a word, of which ``n_dup_lines`` duplicate an earlier line and ``n_closed_lines``
      end in terminal punctuation
    - ``n_repeat_words``: words in any 5-gram that occurs more than once, including its first occurrence
    """

    def build_stats(
        full_text: Column, tokens: Column, lines: Column, rare_chars: Column
    ) -> Column:
        n_chars = F.length(array_join(tokens, ""))
        stats = {
            "n_words": size(tokens),
            "n_distinct_words": size(array_distinct(tokens)),
            "word_chars": n_chars,
            "n_symbols": _count_matching_chars(rare_chars, "#*$%&|<>"),
            "n_letters": n_chars
            - F.length(rare_chars)
            + _count_matching_chars(rare_chars, r"\p{L}\p{M}"),
            "n_capitals": _count_matching_chars(rare_chars, r"\p{Lu}"),
            "n_stops": _count_matching_chars(rare_chars, _SENTENCE_TERMINATORS),
            "n_letterless_words": regexp_count(
                concat(lit(" "), full_text), lit(r"\s[^\s\p{L}]++(?!\S)")
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_closed_lines": size(
                F.filter(
                    lines,
                    lambda line: reverse(line).rlike(_TERMINAL_PUNCTUATION_PATTERN),
                )
            ),
            "n_repeat_words": let(_word_ngrams(tokens), _count_words_in_repeats),
        }
        return struct(
            *(stat.cast("bigint").alias(name) for name, stat in stats.items())
        )

    def parse_text(full_text: Column) -> Column:
        lines = F.filter(split(full_text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        # Most characters are a-z or whitespace. Strip them once to avoid a full scan for each rarer character class.
        rare_chars = regexp_replace(full_text, r"[a-z\s]+", "")
        return struct(
            full_text.alias("whole"),
            words(full_text).alias("words"),
            lines.alias("lines"),
            rare_chars.alias("marks"),
        )

    parsed = let(coalesce(text, lit("")), parse_text)
    return let(
        parsed,
        lambda fields: build_stats(
            fields["whole"], fields["words"], fields["lines"], fields["marks"]
        ),
    )


def _count_matching_chars(text: Column, char_class: str) -> Column:
    return F.length(regexp_replace(text, f"[^{char_class}]+", ""))


def _word_ngrams(tokens: Column) -> Column:
    starts = index_range(size(tokens) - REPEAT_WINDOW + 1)
    return transform(
        starts, lambda start: concat_ws(" ", F.slice(tokens, start + 1, REPEAT_WINDOW))
    )


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by repeated n-gram windows.

    Sorting makes duplicates adjacent. Each repeated window counts only the words before the next repeated window
    starts, so overlaps are counted once.
    """

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def matches_at(entry: Column, index: Column) -> Column:
            return entry["window"].eqNullSafe(get(sorted_windows, index)["window"])

        return sort_array(
            F.filter(
                sorted_windows,
                lambda entry, i: matches_at(entry, i - 1) | matches_at(entry, i + 1),
            )["start"]
        )

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    indexed = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    has_repeats = size(array_distinct(windows)) < size(windows)
    return when(
        has_repeats,
        let(let(sort_array(indexed), find_repeated_starts), count_covered_words),
    ).otherwise(0)
