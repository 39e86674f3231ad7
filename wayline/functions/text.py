"""Text helpers: white-space stripping and Python-style regular expressions.

Users write patterns in Python syntax (``(?P<name>...)`` groups).  Spark
evaluates regular expressions with ``java.util.regex``; the translation here
keeps Python's matching rules where they differ.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by ``strip_ws`` at both ends of a line.
STRIP_CHARS = " \t\r\n"


def strip_ws(col: Column) -> Column:
    """Remove spaces, tabs, CR and LF at both ends (``trim`` removes only spaces)."""
    return F.btrim(col, F.lit(STRIP_CHARS))


# A pattern that opens with ``.*`` (optionally as a group) and has no back
# reference can only match from the start of the text or just after a LF:
# from any later start the same match was already possible earlier.
_LEADING_DOT_STAR = re.compile(r"^(\(\.\*[?+]?\)|\.\*[?+]?)")
_BACK_REFERENCE = re.compile(r"\\[1-9]|\(\?P=|\\g<")


def java_pattern(pattern: str) -> str:
    """Translate a Python regular expression for ``java.util.regex``.

    Named groups ``(?P<name>...)`` become ``(?<name>...)`` and back references
    ``(?P=name)`` become ``\\k<name>``.  The UNIX_LINES flag makes ``.`` and
    ``$`` treat only LF as a line end, as Python does.  A pattern opening
    with ``.*`` gets a look-behind that admits only line starts as match
    starts: Java would otherwise retry the greedy ``.*`` from every position
    of a line, while the matches and their groups stay those of ``re.search``.
    """
    re.compile(pattern)
    translated = re.sub(r"\(\?P<([A-Za-z][A-Za-z0-9]*)>", r"(?<\1>", pattern)
    translated = re.sub(r"\(\?P=([A-Za-z][A-Za-z0-9]*)\)", r"\\k<\1>", translated)
    if _LEADING_DOT_STAR.match(pattern) and not _BACK_REFERENCE.search(pattern):
        translated = r"(?<![^\n])" + translated
    return "(?d)" + translated


def group_index(pattern: str, name: str) -> int:
    """Number of the named group ``name`` in a Python pattern."""
    groups = re.compile(pattern).groupindex
    if name not in groups:
        raise ValueError(f"pattern {pattern!r} has no group named {name!r}")
    return groups[name]


def group_matches(col: Column, pattern: str, name: str) -> Column:
    """Text of the named group in every match, in order; empty when nothing matches."""
    return F.regexp_extract_all(col, F.lit(java_pattern(pattern)), F.lit(group_index(pattern, name)))
