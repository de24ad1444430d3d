"""Column expressions for commit text: whitespace, keywords, hashes and email addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITESPACE = "\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)
# Cleaning also treats the four ASCII information separators as whitespace.
EXTENDED_WHITESPACE = WHITESPACE + "\x1c\x1d\x1e\x1f"
# Consecutive non-whitespace characters. Uses ranges, which match ten times faster than listing each character.
_WORD_PATTERN = r"[^\t-\r\x1c- \x85\p{Z}]+"

# Accepted commit hash and email formats. The pipe in the last character class is a literal.
SHA_PATTERN = r"[a-f0-9]{40}\n?"
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}"


def strip(text: Column | str, trim_chars: str = EXTENDED_WHITESPACE) -> Column:
    """Remove ``trim_chars`` from both ends. SQL's built-in ``trim`` removes only U+0020."""
    return F.btrim(text, F.lit(trim_chars))


def word_count(text: Column | str) -> Column:
    """Count the whitespace-separated words."""
    return F.regexp_count(text, F.lit(_WORD_PATTERN)).cast("long")


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Return whether all of ``text`` matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def mentions_merge_sql(column: str) -> str:
    """Return the SQL expression for ``mentions_merge``, for use in views."""
    return f"coalesce(contains(lower({column}), 'merge'), false)"


def mentions_merge(column: str) -> Column:
    """Return whether the text contains the substring "merge", ignoring case. False for null."""
    return F.expr(mentions_merge_sql(column))


def email_domain(email: Column | str) -> Column:
    """Extract everything after the first ``@``, or null if the domain is missing."""
    return F.nullif(F.regexp_extract(email, "(?s)@(.*)", 1), F.lit(""))
