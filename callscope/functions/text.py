"""Path, text and label expressions with exact white-space rules.

Three different notions of white space matter here:

* ``trim`` in Spark removes U+0020 spaces only; the blank filter and the word
  count are defined on that, so a lone newline is text and counts two words.
* Word separators are runs of space, tab, LF, VT, FF and CR.
* Label cleaning and the "visible text" checks use the set of Python's
  ``str.strip``, which also covers no-break space and U+001C to U+001F.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from callscope.schemas import AUDIO_EXTENSIONS

# Characters for which Python's str.isspace() is true (the str.strip set).
PY_SPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
# Word separators of the word count: space, tab, LF, VT, FF, CR.
WORD_SEPARATORS = "[ \\t\\n\\x0B\\f\\r]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    """Text after the last '/', or the whole path when it has none."""
    return F.substring_index(_col(path), "/", -1)


def raw_extension(path: Column | str) -> Column:
    """Text after the last '.' of the whole path, case kept; '' when there is no '.'."""
    p = _col(path)
    return F.when(p.contains("."), F.substring_index(p, ".", -1)).otherwise(F.lit(""))


def file_extension(path: Column | str) -> Column:
    """Lower-cased text after the last '.' of the whole path; '' when there is no '.'."""
    return F.lower(raw_extension(path))


def is_hidden_name(path: Column | str) -> Column:
    """True when the file name starts with '_' or '.', which file sources skip."""
    return file_name(path).rlike("^[_.]")


def audio_name_pattern(extensions: Iterable[str] = AUDIO_EXTENSIONS,
                       case_insensitive: bool = False) -> str:
    """Regular expression for a visible file name ending in a supported extension."""
    flags = "(?i)" if case_insensitive else ""
    return flags + "^[^_.][^/]*\\.(" + "|".join(extensions) + ")\\z"


def is_nonblank(text: Column | str) -> Column:
    """Not NULL and not empty after removing leading and trailing U+0020 spaces."""
    return F.coalesce(F.trim(_col(text)) != F.lit(""), F.lit(False))


def text_length(text: Column | str) -> Column:
    """Characters of the untrimmed text; NULL for NULL."""
    return F.length(_col(text)).cast("int")


def word_count(text: Column | str) -> Column:
    """1 + runs of word separators after trimming U+0020 spaces ('' gives 1, '\\n' gives 2)."""
    return (F.lit(1) + F.regexp_count(F.trim(_col(text)), F.lit(WORD_SEPARATORS))).cast("int")


def py_strip(text: Column | str) -> Column:
    """Remove leading and trailing white space as Python's str.strip does."""
    return F.regexp_replace(_col(text), f"^{PY_SPACE_CLASS}+|{PY_SPACE_CLASS}+$", "")


def has_visible_text(text: Column | str) -> Column:
    """True when the text holds a character outside the str.strip set; NULL for NULL."""
    return _col(text).rlike(f"[^{PY_SPACE_CLASS[1:-1]}]")


def clean_label(value: Column | str, labels: Iterable[str]) -> Column:
    """Stripped, lower-cased value when it is one of ``labels``, else NULL."""
    cleaned = F.lower(py_strip(value))
    return F.when(cleaned.isin(list(labels)), cleaned)
