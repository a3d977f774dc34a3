"""Normalise text to a canonical form in which all copies of a licence are identical.

Normalisation removes differences in case, punctuation, line wrapping, comment markers, list
numbering, copyright notices, holder names inside clauses, and a few spelling variants. It uses only
built-in DataFrame functions.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from stopwise.llm import frames

# Maps spelling variants found in licence texts to their canonical form.
SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Patterns before and after the copyright holder's name in the BSD, ISC and MIT licences.
HOLDER_CONTEXTS = (
    ("neither the names? of", "may be used to endorse"),
    ("the names? of", "may not be used to endorse"),
    ("software is provided by", "as is"),
    ("as is and", "disclaims? all warranties"),
    ("in no event shall", "be liable"),
)
MAX_HOLDER_LENGTH = 200

# Words that start a licence or notice, and so terminate a copyright notice that has no full stop.
OPENING_WORDS = "all rights|available|distributed|licen[cs]ed|permission|redistribution|released|spdx|this"

# "Copyright" starts a notice only if followed by a symbol, a year or a placeholder. The notice ends
# at the end of the line, an opening word or the next sentence; an initial is not a sentence boundary.
_COPYRIGHT_MARKER = r"(?i:copyright[ \t:]*+(?:\(c\)|[©<\[{]|\d{4})|©|\(c\)[ \t]*+\d{4})"
_NEXT_SENTENCE = r"(?<=[^ .][^ .]\.) ++[A-Z][a-z]*+ [a-z]"
_OPENING = rf"(?i:\b(?:{OPENING_WORDS})\b)"
_COPYRIGHT_NOTICE = rf"{_COPYRIGHT_MARKER}[^\n]*?(?=\n|\z|{_OPENING}|{_NEXT_SENTENCE})"
_SEPARATOR = r"[^\p{L}\p{N}]++"
# A second line of holders is part of the notice if "all rights reserved" follows it.
_SECOND_LINE = rf"\n(?:(?!{_OPENING})[^\n]){{1,{MAX_HOLDER_LENGTH}}}?"
_RIGHTS_RESERVED = rf"(?i:(?:{_SECOND_LINE})??(?:{_SEPARATOR})?all{_SEPARATOR}rights{_SEPARATOR}reserved)"
_LIST_MARKER = (
    r"(?dm)(?:^[^\p{L}\p{N}\n(]*+|[.:;][ \t]++)\(?(?:\d{1,2}[.)]|[a-z]\))(?=\s)"
)


def canonical_segments(text: Column) -> Column:
    """Return the canonical text as lowercase alphanumeric segments, split at newlines and full stops."""
    for step in (_strip_copyright_notices, _normalise_spelling, _strip_holder_names):
        text = frames.let(text, step)
    delimited = F.replace(
        F.regexp_replace(text, _LIST_MARKER, "\n"), F.lit(". "), F.lit("\n")
    )
    alphanumeric = F.regexp_replace(
        F.replace(delimited, F.lit(" ")), r"[^a-z\p{L}\p{N}\n]++", ""
    )
    return F.array_remove(F.split(alphanumeric, "\n"), "")


def has_rights_reserved(text: Column) -> Column:
    """Check for "all rights reserved" after a copyright notice, which ``canonical_segments`` strips."""
    return _contains_any(text, "eserved", "ESERVED") & text.rlike(
        f"(?>{_COPYRIGHT_NOTICE}){_RIGHTS_RESERVED}"
    )


def _contains_any(text: Column, *substrings: str) -> Column:
    """Check for any of the substrings, as a cheap prefilter that lets most texts skip a regex."""
    return reduce(operator.or_, map(text.contains, substrings))


def _strip_copyright_notices(text: Column) -> Column:
    stripped = F.regexp_replace(text, f"{_COPYRIGHT_NOTICE}{_RIGHTS_RESERVED}?", "\n")
    has_marker = _contains_any(text, "opyright", "OPYRIGHT", "©", "(c)", "(C)")
    return F.when(has_marker, stripped).otherwise(text)


def _normalise_spelling(text: Column) -> Column:
    def replace_variant(text: Column, pair: Column) -> Column:
        return F.when(
            F.contains(text, pair[0]), F.replace(text, pair[0], pair[1])
        ).otherwise(text)

    return F.aggregate(
        F.lit([list(pair) for pair in SPELLING_VARIANTS.items()]),
        F.lower(text),
        replace_variant,
    )


def _strip_holder_names(text: Column) -> Column:
    stripped = text
    for context in HOLDER_CONTEXTS:
        before, after = (part.replace(" ", _SEPARATOR) for part in context)
        pattern = rf"(?s)\b{before}\b.{{1,{MAX_HOLDER_LENGTH}}}?\b{after}"
        stripped = F.regexp_replace(
            stripped, pattern, " ".join(context).replace("s?", "")
        )
    return F.when(text.contains("liable"), stripped).otherwise(text)
