"""Text cleaning and tokenization. Functions propagate nulls unless documented otherwise.

Java regexes match an explicit list of ASCII characters several times faster than a union of ranges or Unicode
categories, so patterns that scan the full text first exclude common characters with such a list.
"""

import re
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_join,
    btrim,
    call_function,
    coalesce,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    translate,
    trim,
)

from buyerpulse.functions.columns import ColumnOrName, as_column, bind, sql_string

# Unicode whitespace and the separators U+001C to U+001F, as literal characters and as a regex character class body.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
_SPACE_CLASS = r"\s\p{Z}\x1C-\x1F\x85"
SPACE_RUN = f"[{_SPACE_CLASS}]+"

_NON_STANDARD_SPACE = f"[[^ -~]&&[{_SPACE_CLASS}]]"
_PUNCTUATION = (
    rf"[^{string.ascii_lowercase}{string.digits} ](?<![\p{{L}}\p{{N}}_{_SPACE_CLASS}])"
)
_NON_LETTER = f"[^{string.ascii_lowercase} ](?<![{_SPACE_CLASS}])"
_NON_SPACE_ASCII = re.escape(
    "".join(
        character for character in map(chr, range(128)) if character not in WHITE_SPACE
    )
)
# Matches a run of whitespace and non-ASCII characters, except a single plain space.
_IRREGULAR_SEPARATOR = f"[^{_NON_SPACE_ASCII}]++(?<![{_NON_SPACE_ASCII}] )"


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or whitespace-only. Never returns null."""
    return trimmed(or_empty(text)) == ""


def squeeze_spaces(text: ColumnOrName) -> Column:
    """Collapse consecutive whitespace into a single space and trim the result."""
    return trim(
        regexp_replace(regexp_replace(text, _NON_STANDARD_SPACE, " "), "  +", " ")
    )


def scrub_non_ascii(text: ColumnOrName) -> Column:
    """Replace non-ASCII characters with spaces and collapse whitespace to remove encoding artifacts."""
    return trim(regexp_replace(text, _IRREGULAR_SEPARATOR, " "))


def strip_punctuation(text: ColumnOrName) -> Column:
    """Remove everything except letters, numbers, underscores and whitespace: 'wi-fi' becomes 'wifi'."""
    return regexp_replace(text, _PUNCTUATION, "")


def _filter_tokens(
    tokens: ColumnOrName, word_list: Iterable[str], keep_listed: bool
) -> Column:
    # Build the predicate as SQL so a long word list takes one Py4J call instead of one per word.
    literals = ", ".join(map(sql_string, sorted(word_list)))
    is_listed = f"token IN ({literals})" if literals else "false"
    return call_function(
        "filter",
        as_column(tokens),
        expr(f"token -> {'' if keep_listed else 'NOT '}{is_listed}"),
    )


def only(tokens: ColumnOrName, allowed: Iterable[str]) -> Column:
    """Keep only the tokens in `allowed`, preserving order and duplicates."""
    return _filter_tokens(tokens, allowed, keep_listed=True)


def exclude_tokens(tokens: ColumnOrName, excluded: Iterable[str]) -> Column:
    """Remove the tokens in `excluded`, preserving order and duplicates."""
    return _filter_tokens(tokens, excluded, keep_listed=False)


def remove_stop_words(text: ColumnOrName, stop_words: Iterable[str]) -> Column:
    """Split on whitespace, drop the stop words and join the rest with single spaces."""
    tokens = split(regexp_replace(text, _NON_STANDARD_SPACE, " "), " ")
    return array_join(exclude_tokens(tokens, {"", *stop_words}), " ")


def clean_text(text: ColumnOrName, stop_words: Iterable[str]) -> Column:
    """Lower-case, strip punctuation, drop stop words: 'NOT a good Wi-Fi router!' -> 'good wifi router'."""
    return remove_stop_words(strip_punctuation(lower(text)), stop_words)


def topic_tokens(cleaned_text: ColumnOrName, stop_words: Iterable[str]) -> Column:
    """Extract tokens of three or more letters a-z from cleaned text, excluding stop words."""
    return exclude_tokens(
        regexp_extract_all(cleaned_text, lit("[a-z]{3,}"), 0), stop_words
    )


def topic_text(cleaned_text: ColumnOrName, stop_words: Iterable[str]) -> Column:
    """Join the output of `topic_tokens` into a space-separated string."""
    return array_join(topic_tokens(cleaned_text, stop_words), " ")


def normalize_product(name: ColumnOrName) -> Column:
    """Normalize a product name to lowercase letters and spaces, so 'Fan 100' and 'fan 200' match."""
    return squeeze_spaces(regexp_replace(lower(name), _NON_LETTER, ""))


def words(text: ColumnOrName) -> Column:
    """Lowercase the text and tokenize it into runs of the letters a-z."""
    return regexp_extract_all(lower(text), lit("[a-z]+"), 0)


def append_bigrams(tokens: ColumnOrName) -> Column:
    """Return the tokens followed by their bigrams, each joined by a space."""

    def with_bigrams(unigrams: Column) -> Column:
        bigrams = transform(
            unigrams, lambda token, i: concat(token, lit(" "), get(unigrams, i + 1))
        )
        return concat(unigrams, array_compact(bigrams))

    return bind(tokens, with_bigrams)


def combine_text(separator: str, *columns: ColumnOrName) -> Column:
    """Concatenate text columns with a separator. A null is treated as '' and keeps its separator."""
    return concat_ws(separator, *map(or_empty, columns))


def display_name(value: ColumnOrName) -> Column:
    """Format a label for display: 'Toys_Kids' becomes 'Toys Kids'."""
    return trimmed(translate(value, "_", " "))
