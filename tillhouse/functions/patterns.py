"""SQL for matching product names against search keywords.

Keywords match case-insensitively anywhere in a name. `%` matches any sequence of characters, `_`
matches a single character, and a backslash escapes the next character. The search wraps the
keyword in `%`, so a trailing backslash escapes the closing `%`.

Every function takes SQL expressions and returns one, for use in both DataFrames and SQL functions.
"""

from __future__ import annotations

# Lengths of the name fragments (n-grams) used as join keys. Longer fragments leave fewer candidates
# for the full comparison; length 0 handles keywords with no literal characters.
FRAGMENT_LENGTHS = (0, 1, 2, 4, 8)


def _like_pattern_sql(keyword: str) -> str:
    return f"lower(concat('%', {keyword}, '%'))"


def fragment_sql(keyword: str) -> str:
    """Build SQL for the keyword's join key, a substring of every matching lowercased name.

    The key is a suffix of the keyword's longest literal segment, with a length from
    `FRAGMENT_LENGTHS`. Names start with the manufacturer, so a suffix is more selective than a
    prefix.
    """
    segments = rf"regexp_extract_all({_like_pattern_sql(keyword)}, r'(?s)(?:\\.|[^\\%_])*+', 0)"
    literals = rf"transform({segments}, run -> regexp_replace(run, r'(?s)\\(.)', '$1'))"
    length_cases = " ".join(
        f"WHEN char_length(run) >= {length} THEN {length}"
        for length in FRAGMENT_LENGTHS[::-1]
    )
    candidate = f"named_struct('size', char_length(run), 'tail', right(run, CASE {length_cases} END))"
    return f"array_max(transform({literals}, run -> {candidate})).tail"


def regex_sql(keyword: str) -> str:
    """Build SQL that converts the keyword to a regex, or null if it has no wildcards or escapes.

    Each `%` opens an atomic group, so a keyword with many of them cannot cause catastrophic
    backtracking. Unlike in `LIKE`, escaping an ordinary character is not an error.
    """
    tokens = rf"regexp_extract_all({_like_pattern_sql(keyword)}, r'(?s)\\.|%+|.', 0)"
    regex_tokens = rf"""transform({tokens}, token -> CASE
        WHEN startswith(token, '%') THEN ')(?>.*?'
        WHEN token = '_' THEN '.'
        ELSE regexp_replace(right(token, 1), r'\p{{Punct}}', r'\\$0')
    END)"""
    regex = rf"concat(r'(?s)\A(?:', array_join({regex_tokens}, ''), r'\z)')"
    return rf"IF({keyword} RLIKE r'[\\%_]', {regex}, NULL)"


def matches_sql(lower_name: str, lower_keyword: str, regex: str) -> str:
    """Build a predicate matching a lowercased name to a lowercased keyword and its `regex_sql`."""
    return f"IF({regex} IS NULL, contains({lower_name}, {lower_keyword}), {lower_name} RLIKE {regex})"
