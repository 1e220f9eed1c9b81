"""URL parsing helpers. All components are empty if the URL is null or contains no ``://``."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, translate

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def extract_query_string(url: Column) -> Column:
    return _extract_url_part(url, 3)


def extract_section(url: Column) -> Column:
    """Extract the top-level directory, such as ``/news/``, or ``/`` for a root-level page."""
    return regexp_extract(extract_path(url), "^/([^/]*/)?", 0)


def _extract_url_part(url: Column, group_idx: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group_idx)
