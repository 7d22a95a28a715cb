"""Column expressions for text: field splitting, blank tests and trimming."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as the JVM's Character.isWhitespace sees it: space, tab, line
# breaks, the other ASCII separators and the Unicode space separators except
# the no-break ones (U+00A0, U+2007, U+202F), which count as content.
_BLANK_CLASS = r"\p{javaWhitespace}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(text: Column | str, sep: str) -> Column:
    """Split on a literal separator the way line-oriented jobs split records.

    Leading and inner empty fields are kept, trailing empty fields are
    dropped, an empty string gives one empty field and a string made only of
    separators gives no fields at all.
    """
    text = _col(text)
    quoted = re.escape(sep)
    stripped = F.regexp_replace(text, F.lit(f"(?:{quoted})+\\z"), F.lit(""))
    return (
        F.when(text.isNull(), F.lit(None))
        .when((F.length(stripped) == 0) & (F.length(text) > 0), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )


def is_blank(text: Column | str) -> Column:
    """True when the value is null, empty or only whitespace (no-break space is content)."""
    text = _col(text)
    return text.isNull() | ~text.rlike(f"[^{_BLANK_CLASS}]")


def trim_control(text: Column | str) -> Column:
    """Strip characters up to U+0020 from both ends (tabs and line breaks included)."""
    return F.regexp_replace(_col(text), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def ascii_digits(text: Column | str, max_len: int = 18) -> Column:
    """True when the value is 1..max_len ASCII digits and nothing else."""
    return _col(text).rlike(f"^[0-9]{{1,{max_len}}}\\z")


def utf8_text(payload: Column | str) -> Column:
    """Decode UTF-8 bytes to text; invalid sequences become U+FFFD."""
    return F.make_valid_utf8(_col(payload).cast("string"))
