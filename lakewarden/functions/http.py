"""Column expressions for HTTP request paths."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8, regexp_replace, when


def matches_signature(path: Column, patterns: Iterable[str]) -> Column:
    """Check whether any pattern matches anywhere in `path`, ignoring ASCII case."""
    return path.rlike("|".join(f"(?i:{pattern})" for pattern in patterns))


def url_decode(path: Column) -> Column:
    """Decode one layer of URL encoding, leaving malformed escapes unchanged.

    Spark's decoder rejects the whole string if it has a stray `%`, which would let an attacker bypass
    decoding. Stray percent signs are therefore escaped first.
    """
    return F.url_decode(
        regexp_replace(make_valid_utf8(path), r"%(?!\p{XDigit}{2})", "%25")
    )


def may_be_encoded(path: Column) -> Column:
    """Check whether decoding could change `path`. This is much cheaper than decoding it."""
    return path.contains("%") | path.contains("+")


def url_decode_twice(path: Column) -> Column:
    """URL-decode `path` twice, since double encoding is commonly used to obfuscate injections."""
    return when(may_be_encoded(path), url_decode(url_decode(path))).otherwise(path)
