"""Website normalization as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A URL's scheme (a letter, then letters, digits, '+', '-', '.') and its authority
# (after '//' up to the first '/', '?' or '#').
_SCHEME_AUTHORITY = r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)"
BASE_URL_MAX = 100


def base_url(website: Column, max_length: int = BASE_URL_MAX) -> Column:
    """Lower-cased scheme, ``'://'`` and the authority as written, cut to ``max_length``.

    User info, host case, ``www.`` and port are kept.  Without a scheme and a
    non-empty authority the result is ``''``; a null website stays null.
    """
    scheme = F.regexp_extract(website, _SCHEME_AUTHORITY, 1)
    authority = F.regexp_extract(website, _SCHEME_AUTHORITY, 2)
    joined = F.concat(F.lower(scheme), F.lit("://"), authority)
    return F.when(website.isNull(), F.lit(None).cast("string")).when(
        (scheme == "") | (authority == ""), F.lit("")).otherwise(F.substring(joined, 1, max_length))
