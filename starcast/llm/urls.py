"""Column expressions for parsing URLs and computing their lexical features."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return F.translate(
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``. Without ``://``, host and path are empty."""
    return F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


def url_suffixes(host: Column, path: Column) -> dict[str, Column]:
    """Return the TLD, domain and file extension, which are common enough to target-encode."""
    return {
        "top_level": F.substring_index(host, ".", -1),
        "domain": F.substring_index(host, ".", -2),
        "extension": F.regexp_extract(path, r"\.(\w{1,8})\z", 1),
    }


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return numeric features computed from the URL string alone."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": _count_matches(host, r"[^.]+"),
        "path_depth": _count_matches(path, r"[^/]+"),
        "digit_ratio": _match_ratio(url, r"\d"),
        "host_digit_ratio": _match_ratio(host, r"\d"),
        "host_hyphens": _count_matches(host, "-"),
        "escapes": _count_matches(url, r"%\p{XDigit}{2}"),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": _count_matches(query, r"[^&;]+"),
        "tracking_parameters": _count_matches(
            query, r"(^|[&;])(utm_|ref=|aff|gclid=|fbclid=)"
        ),
    }


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _match_ratio(text: Column, pattern: str) -> Column:
    return _count_matches(text, pattern) / F.greatest(F.length(text), F.lit(1))


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of the text's character distribution, in bits per character."""
    distinct_chars = F.array_remove(F.array_distinct(F.split(text, "")), "")
    frequencies = F.transform(
        distinct_chars, lambda c: 1 - F.length(F.replace(text, c)) / F.length(text)
    )
    return F.aggregate(frequencies, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))
