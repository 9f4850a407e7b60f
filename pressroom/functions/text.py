"""Text and HTML handling as chains of built-in regular-expression functions.

HTML is handled by pattern, not parsed: good enough for search copies and link extraction from
block-editor markup, and it keeps the work inside the JVM.  The patterns avoid lookaround and
backreferences so that the same expressions also run in other engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markup whose text is never content: comments, scripts and styles.
IGNORED_MARKUP_RES = (
    r"(?s)<!--.*?-->",
    r"(?is)<script\b[^>]*>.*?</script\s*>",
    r"(?is)<style\b[^>]*>.*?</style\s*>",
)

_QUOTED = r"""(?:"([^"]*)"|'([^']*)')"""
_QUOTED_RAW = r"""("[^"]*"|'[^']*')"""

# Attribute values of the elements that carry links, with their surrounding quotes.
A_HREF_RE = r"(?i)<a\s+(?:[^>]*?\s)?href\s*=\s*" + _QUOTED_RAW
IMG_SRC_RE = r"(?i)<img\s+(?:[^>]*?\s)?src\s*=\s*" + _QUOTED_RAW
IFRAME_SRC_RE = r"(?i)<iframe\s+(?:[^>]*?\s)?src\s*=\s*" + _QUOTED_RAW

# (pattern, replacement) steps turning cleaned HTML into searchable markdown, in order.
MARKDOWN_STEPS: tuple[tuple[str, str], ...] = (
    *[(rf"(?is)<h{n}\b[^>]*>(.*?)</h{n}\s*>", "\n" + "#" * n + " $1\n") for n in range(1, 7)],
    (r"(?is)<a\s+(?:[^>]*?\s)?href\s*=\s*" + _QUOTED + r"[^>]*>(.*?)</a\s*>", "[$3]($1$2)"),
    (
        r"(?is)<img\s+(?:[^>]*?\s)?alt\s*=\s*" + _QUOTED + r"(?:[^>]*?\s)?src\s*=\s*" + _QUOTED + r"[^>]*>",
        "![$1$2]($3$4)",
    ),
    (
        r"(?is)<img\s+(?:[^>]*?\s)?src\s*=\s*" + _QUOTED + r"(?:[^>]*?\s)?alt\s*=\s*" + _QUOTED + r"[^>]*>",
        "![$3$4]($1$2)",
    ),
    (r"(?is)<img\s+(?:[^>]*?\s)?src\s*=\s*" + _QUOTED + r"[^>]*>", "![]($1$2)"),
    (r"(?i)<li\b[^>]*>", "\n- "),
    (r"<[^>]*>", ""),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&nbsp;", " "),
    ("&amp;", "&"),
)

# A word: a maximal run of Unicode letters and digits.
WORD_RE = r"[\p{L}\p{N}]+"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ignored_markup(html) -> Column:
    out = _c(html)
    for pattern in IGNORED_MARKUP_RES:
        out = F.regexp_replace(out, pattern, "")
    return out


def html_to_markdown(html) -> Column:
    """Searchable markdown copy of HTML: headings, links, images and list items kept, tags dropped."""
    out = strip_ignored_markup(html)
    for pattern, replacement in MARKDOWN_STEPS:
        out = F.regexp_replace(out, pattern, replacement)
    return out


def quoted_values(html, pattern: str) -> Column:
    """All attribute values captured by ``pattern`` (group 1, quotes included), quotes removed."""
    raw = F.regexp_extract_all(_c(html), F.lit(pattern), 1)
    return F.transform(raw, lambda v: F.substring(v, 2, F.length(v) - 2))


def word_count(text) -> Column:
    """Number of words; 0 for NULL or empty text."""
    return F.coalesce(F.regexp_count(_c(text), F.lit(WORD_RE)), F.lit(0)).cast("bigint")
