"""Column standardisation: the cleaning rules applied to keys, names and text.

Every rule is a built-in Spark expression, so cleaning stays inside
whole-stage code generation.  ``trim`` here removes spaces only; tabs and
other whitespace are kept unless a rule collapses them explicitly.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters after which a personal name starts a new capitalised word.
NAME_WORD_BREAK = r"(?<=[\s.,_/-])"

# Address line rule: the standalone word STE becomes SUITE, then these
# punctuation marks are deleted and whitespace runs collapse to one space.
SUITE_WORD = r"\bSTE\b"
SUITE_REPLACEMENT = "SUITE"
ADDRESS_PUNCTUATION = r"[-.#]"


def code(c: Column | str) -> Column:
    """Trim spaces and upper-case: keys, numbers and labels."""
    return F.upper(F.trim(_col(c)))


def text(c: Column | str) -> Column:
    """Trim spaces and keep the case: free text."""
    return F.trim(_col(c))


def name_case(c: Column | str) -> Column:
    """Trim, then capitalise each word, a word starting after whitespace or . , _ / -."""
    pieces = F.split(F.trim(_col(c)), NAME_WORD_BREAK)
    capitalised = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    return F.array_join(capitalised, "")


def address_line(c: Column | str) -> Column:
    """Suite forms unified, punctuation removed, whitespace collapsed, upper-cased."""
    suite = F.regexp_replace(_col(c), SUITE_WORD, SUITE_REPLACEMENT)
    bare = F.regexp_replace(suite, ADDRESS_PUNCTUATION, "")
    collapsed = F.regexp_replace(bare, r"\s+", " ")
    return F.upper(F.trim(collapsed))


def parent_key(c: Column | str, width: int = 11) -> Column:
    """The organisation (parent) id: the first ``width`` characters of a key."""
    return F.substring(_col(c), 1, width)


def prefer_with_fallback(preferred: Column | str, fallback: Column | str) -> Column:
    """The preferred value or else the fallback, left-trimmed and upper-cased."""
    return F.upper(F.ltrim(F.coalesce(_col(preferred), _col(fallback))))


def override_labels(key: Column | str, label: Column | str, overrides: dict) -> Column:
    """A canonical label for listed ids; other ids keep their label."""
    out = _col(label)
    for k, v in reversed(list(overrides.items())):
        out = F.when(_col(key) == F.lit(k), F.lit(v)).otherwise(out)
    return out


def completeness_score(cols: Iterable[str]) -> Column:
    """How many of the listed fields are non-NULL (an empty string counts)."""
    terms = [F.col(c).isNotNull().cast("int") for c in cols]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def standardize_codes(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.withColumns({c: code(c) for c in cols})


def trim_text(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.withColumns({c: text(c) for c in cols})


def positional_signature(c: Column | str, spans: Iterable[tuple[int, int]]) -> list[Column]:
    """Fixed 1-based ``(start, length)`` spans of a string, as match keys."""
    return [F.substring(_col(c), start, length) for start, length in spans]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- reference SQL (DuckDB) for the same rules -----------------------------

def sql_code(c: str) -> str:
    return f"upper(trim({c}))"


def sql_name_case(c: str) -> str:
    return (
        "array_to_string(list_transform(regexp_extract_all(trim(" + c + r"), '[^\s.,_/-]*[\s.,_/-]?'),"
        " lambda x: upper(x[1]) || lower(x[2:])), '')"
    )


def sql_address_line(c: str) -> str:
    return (
        "upper(trim(regexp_replace(regexp_replace(regexp_replace("
        + c
        + r", '\bSTE\b', 'SUITE', 'g'), '[-.#]', '', 'g'), '\s+', ' ', 'g')))"
    )
