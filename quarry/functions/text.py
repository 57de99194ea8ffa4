"""Text cleaning expressions.

Markup, link and character-class steps are built-in regular expressions
(JVM side).  HTML entity decoding, which needs a lookup of named and numeric
references, is an Arrow-batched pandas UDF over the standard library's
``html.unescape``; only the references themselves go to Python, not the texts.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType


SCRIPT_STYLE = r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>"
COMMENT = r"(?s)<!--.*?-->"
TAG = r"(?s)<[^>]*>"
LINK = r"(?:https?|ftp|ssh)://\S*"
WHITESPACE = r"(?U)\s+"
REFERENCE = r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[^\t\n\f <&#;]{1,32};?)"


@pandas_udf(ArrayType(StringType()))
def _unescape(s: pd.Series) -> pd.Series:
    return s.map(lambda refs: None if refs is None else [html.unescape(r) for r in refs])


def decode_entities(col: Column) -> Column:
    """Decode named and numeric HTML entities."""
    decoded = _unescape(F.when(col.contains("&"), F.regexp_extract_all(col, F.lit(REFERENCE), F.lit(0))))
    between = F.split(col, REFERENCE, -1)  # one more than there are references
    return F.coalesce(F.array_join(F.zip_with(between, decoded, lambda t, r: F.concat(t, F.coalesce(r, F.lit("")))), ""), col)


def strip_markup(col: Column, comments: bool = False) -> Column:
    """Drop script and style elements with their content, then every tag, without adding spaces."""
    out = F.regexp_replace(col, SCRIPT_STYLE, "")
    if comments:
        out = F.regexp_replace(out, COMMENT, "")
    return F.regexp_replace(out, TAG, "")


def strip_links(col: Column) -> Column:
    """Remove http, https, ftp and ssh links with the non-space characters after them."""
    return F.regexp_replace(col, LINK, "")


def html_to_text(col: Column) -> Column:
    """Visible text of a page: no script, style, comments or tags; entities decoded;
    white space (non-breaking spaces too) squeezed to one space; case kept."""
    text = decode_entities(strip_markup(col, comments=True))
    return F.trim(F.regexp_replace(text, WHITESPACE, " "))


def ascii_words(col: Column) -> Column:
    """Lower-case, every character other than a-z and 0-9 to a space, spaces squeezed and trimmed."""
    out = F.regexp_replace(F.lower(col), "[^a-z0-9]", " ")
    return F.trim(F.regexp_replace(out, " +", " "))


def plain_review(col: Column) -> Column:
    """Markup and links removed, entities decoded."""
    return strip_links(decode_entities(strip_markup(col)))


def clean_review(col: Column) -> Column:
    """``plain_review``, then ``ascii_words``."""
    return ascii_words(plain_review(col))


def _kept(col: Column, dropped: str, by: str) -> Column:
    """Lower-case text with characters of a class replaced, white space squeezed and trimmed."""
    return F.lower(F.trim(F.regexp_replace(F.regexp_replace(col, dropped, by), WHITESPACE, " ")))


def letters_only(col: Column) -> Column:
    """Every character other than A-Z and a-z becomes a space."""
    return _kept(col, "[^A-Za-z]", " ")


def hyphenated(col: Column) -> Column:
    """Punctuation and accented letters are deleted, hyphens stay, so "Don't buy A-4!" gives "dont buy a-4"."""
    return _kept(col, r"(?U)[^A-Za-z0-9\s-]", "")


def joined(col: Column) -> Column:
    """As ``hyphenated``, with hyphens deleted too."""
    return _kept(col, r"(?U)[^A-Za-z0-9\s]", "")


def split_tokens(col: Column) -> Column:
    """Split on single spaces and drop empty tokens; null stays null."""
    return F.filter(F.split(col, " "), lambda t: t != "")


def drop_stopwords(tokens: Column, stopwords: list[str]) -> Column:
    """Remove stop words, keeping order and repeats."""
    stop = sorted(set(stopwords))
    return F.filter(tokens, lambda t: ~t.isin(stop))
