"""Text columns: tokens, normalised forms, hashtags and mentions.

Tokens follow the classic MLlib ``Tokenizer`` rule: lower-case the text, then
split at every single whitespace character (space, tab, LF, CR, form feed,
vertical tab).  Leading or doubled whitespace yields empty tokens, trailing
empty tokens are dropped, text made only of whitespace yields no token and the
empty text yields one empty token.  A no-break space does not split.

Everything here is a built-in Spark SQL expression, so it runs inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex \s is exactly the six ASCII whitespace characters listed above.
SPLIT_CHAR = r"\s"
# Whitespace for trimming and collapsing also covers the no-break space.
WIDE_SPACE = "[\\s\\u00A0]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function(value)``, with the value computed once per row however often the function uses it."""
    return F.transform(F.array(value), function)[0]


def tokens(text: Column | str) -> Column:
    """Lower-cased whitespace tokens with trailing empty tokens dropped."""
    lowered = F.lower(_col(text))
    stripped = F.regexp_replace(lowered, r"\s+\z", "")
    return (
        F.when(lowered.rlike(r"^\s+\z"), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, SPLIT_CHAR, -1))
    )


def nonempty_tokens(text: Column | str) -> Column:
    """Tokens with every empty token removed."""
    return F.filter(tokens(text), lambda t: t != F.lit(""))


def token_count(text: Column | str) -> Column:
    return F.size(tokens(text))


def collapse_space(text: Column | str) -> Column:
    """Each run of whitespace (no-break space included) becomes one space, then trim."""
    collapsed = F.regexp_replace(_col(text), WIDE_SPACE + "+", " ")
    return F.regexp_replace(collapsed, r"^ | \z", "")


def normalised_text(text: Column | str) -> Column:
    """Lower-case text with whitespace runs collapsed and the ends trimmed."""
    return F.lower(collapse_space(text))


def strip_retweet_prefix(text: Column | str) -> Column:
    """Remove a leading 'RT @name: ' (any case of RT) from a post."""
    return F.regexp_replace(_col(text), r"^(?i:rt) @[A-Za-z0-9_]+: ", "")


def trim_wide(text: Column | str) -> Column:
    """Remove leading and trailing whitespace, no-break space included."""
    return F.regexp_replace(_col(text), "^" + WIDE_SPACE + "+|" + WIDE_SPACE + "+\\z", "")


def is_blank(text: Column | str) -> Column:
    """True for empty text or text of whitespace only."""
    return _col(text).rlike("^" + WIDE_SPACE + "*\\z")


def clean_text(text: Column | str) -> Column:
    """Normalise a post before features.

    Decode the common HTML entities (&quot; &lt; &gt; then &amp;), replace
    links with 'URL' and @-mentions with '@USER', collapse whitespace, trim
    and lower-case.  Only entities encoded twice and links in upper case change
    again when it is applied to its own result.
    """
    t = _col(text)
    t = F.replace(t, F.lit("&quot;"), F.lit('"'))
    t = F.replace(t, F.lit("&lt;"), F.lit("<"))
    t = F.replace(t, F.lit("&gt;"), F.lit(">"))
    t = F.replace(t, F.lit("&amp;"), F.lit("&"))
    t = F.regexp_replace(t, "(?<![^\\s\\u00A0])https?://[^\\s\\u00A0]*", "URL")
    t = F.regexp_replace(t, "@[A-Za-z0-9_]+", "@USER")
    return F.lower(collapse_space(t))


#: Emoticons of each mood; directly before a letter or digit they are something else, such as ``:Done``.
_NOT_IN_WORD = r"(?![\p{L}\p{Nd}])"
HAPPY_PATTERN = r"(?::\)|:-\)|=\)|:D)" + _NOT_IN_WORD
SAD_PATTERN = r"(?::\(|:-\(|=\()" + _NOT_IN_WORD


def emoticon_target(text: Column | str) -> Column:
    """4 for a post with happy emoticons only, 0 with sad ones only, else null."""
    happy, sad = _col(text).rlike(HAPPY_PATTERN), _col(text).rlike(SAD_PATTERN)
    return F.when(happy & ~sad, F.lit(4)).when(sad & ~happy, F.lit(0)).cast("tinyint")


def without_emoticons(text: Column | str) -> Column:
    """The text without emoticons, with single blanks and none at the ends."""
    return collapse_space(F.regexp_replace(_col(text), f"{HAPPY_PATTERN}|{SAD_PATTERN}", ""))


HASHTAG_PATTERN = r"(?<![\p{L}\p{Nd}_])#[\p{L}\p{Nd}_]+"
MENTION_PATTERN = r"(?<![\p{L}\p{Nd}_])@([A-Za-z0-9_]+)"


def hashtags(text: Column | str) -> Column:
    """Distinct lower-cased hashtags of a post, each keeping its '#'."""
    return F.array_distinct(
        F.transform(F.regexp_extract_all(_col(text), F.lit(HASHTAG_PATTERN), 0), lambda h: F.lower(h))
    )


def mentions(text: Column | str) -> Column:
    """Distinct lower-cased handles mentioned with '@' in a post."""
    return F.array_distinct(
        F.transform(F.regexp_extract_all(_col(text), F.lit(MENTION_PATTERN), 1), lambda h: F.lower(h))
    )


def token_pairs(toks: Column | str) -> Column:
    """Adjacent pairs of a token array, joined by one space (linear in the array length)."""
    t = _col(toks)
    n = F.greatest(F.size(t) - 1, F.lit(0))
    pairs = F.arrays_zip(F.slice(t, 1, n).alias("a"), F.slice(t, 2, n).alias("b"))
    return F.transform(pairs, lambda p: F.concat(p["a"], F.lit(" "), p["b"]))


def bigrams(text: Column | str) -> Column:
    """Adjacent pairs of non-empty tokens joined by one space."""
    return once(nonempty_tokens(text), token_pairs)
