"""Text expressions: normalization keys, answer parsing, tokens, URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Telegram permalink prefix of channels and posts.
TELEGRAM_PREFIX = "https://t.me/"

# A post_url of the form https://t.me/<channel>/<digits>.
POST_URL_PATTERN = r"^https://t\.me/([^/]+)/([0-9]+)\z"


def strip_ws(c: Column) -> Column:
    """Remove white space at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def strip_answer(c: Column) -> Column:
    """White space, then one double quote at each end, then white space again."""
    return strip_ws(F.regexp_replace(strip_ws(c), r'^"|"$', ""))


def answer_int(c: Column) -> Column:
    """The integer a model answered, or NULL when the answer is not one.

    Valid after :func:`strip_answer`: an optional minus sign and decimal
    digits within the 32-bit range.
    """
    s = strip_answer(c)
    return F.when(s.rlike(r"^-?[0-9]+\z"), s.try_cast("int"))


def text_key(c: Column) -> Column:
    """Lower case, white space runs collapsed to one space, trimmed."""
    return strip_ws(F.regexp_replace(F.lower(c), r"\s+", " "))


def is_blank(c: Column) -> Column:
    """NULL, empty or only white space."""
    return c.isNull() | (strip_ws(c) == F.lit(""))


def is_textless(c: Column) -> Column:
    """NULL or empty; white space alone still counts as text."""
    return c.isNull() | (c == F.lit(""))


def word_tokens(c: Column) -> Column:
    """Lower-cased words: runs of letters or digits, empties dropped."""
    return F.filter(F.split(F.lower(c), r"[^\p{L}\p{N}]+"), lambda t: t != F.lit(""))


def post_url(channel: Column, message_id: Column) -> Column:
    return F.concat(F.lit(TELEGRAM_PREFIX), channel, F.lit("/"), message_id.cast("string"))


def html_escape(c: Column) -> Column:
    """Escape the characters HTML gives a meaning: ``&``, ``<``, ``>`` and ``"``."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    return F.replace(out, F.lit('"'), F.lit("&quot;"))


def markdown_escape(c: Column) -> Column:
    """A backslash before each character that MarkdownV2 gives a meaning, and before backslashes."""
    return F.regexp_replace(c, r"([_*\[\]()~`>#+\-=|{}.!\\])", r"\\$1")


def _consecutive(toks: Column) -> Column:
    """Each three consecutive tokens joined by a space, repeats included; fewer than three tokens give the whole list.

    They are built by zipping the array with itself shifted by one and
    two, so no lambda re-reads the array per position.  Pass a column (not
    an expression) so the tokens are computed once.
    """
    n = F.size(toks)
    pairs = F.zip_with(toks, F.slice(toks, 2, F.greatest(n - 1, F.lit(0))),
                       lambda a, b: F.concat(a, F.lit(" "), b))
    triples = F.zip_with(pairs, F.slice(toks, 3, F.greatest(n - 2, F.lit(0))),
                         lambda ab, c: F.concat(ab, F.lit(" "), c))
    return F.when(n < 3, F.array(F.array_join(toks, " "))).otherwise(F.filter(triples, lambda x: x.isNotNull()))


def token_shingles(toks: Column) -> Column:
    """Distinct 3-shingles of a token array (see :func:`_consecutive`), sorted."""
    return F.array_sort(F.array_distinct(_consecutive(toks)))


def shingle_hashes(toks: Column) -> Column:
    """The shingles of :func:`token_shingles` as distinct 64-bit hashes, sorted."""
    return F.sort_array(F.array_distinct(F.transform(_consecutive(toks), lambda s: F.xxhash64(s))))


def shingles(text: Column) -> Column:
    """Distinct word 3-shingles of a text (see :func:`token_shingles`)."""
    return token_shingles(word_tokens(text))


def key_post_url(row_key: Column) -> Column:
    """The post part of a call's row key: everything before the first ``#``."""
    return F.substring_index(row_key, "#", 1)


def url_channel(url: Column) -> Column:
    """Channel of a post_url ``https://t.me/<channel>/<digits>``, else NULL."""
    return F.when(url.rlike(POST_URL_PATTERN), F.regexp_extract(url, POST_URL_PATTERN, 1))


def url_message_id(url: Column) -> Column:
    return F.when(url.rlike(POST_URL_PATTERN), F.regexp_extract(url, POST_URL_PATTERN, 2).try_cast("bigint"))
