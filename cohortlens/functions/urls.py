"""Domain and host extraction from URLs as column expressions.

Three rules are offered:

* :func:`log_domain` - the project's domain grammar, used for logs and visits;
* :func:`heuristic_domain` - a two-step character heuristic that loses some
  characters (kept because earlier outputs were made with it);
* :func:`url_host` - the host by generic URL syntax.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One domain label: ASCII letters, digits, '-', '%' and Russian letters except ё/Ё.
_LABEL = "[A-Za-z0-9%а-яА-Я-]+"

# The domain grammar, matched from the start of the URL after upper-case '%2F'
# became '/' and a '/' was appended: scheme http or https, ':' or '%3A', '//',
# an optional 'www.', two or more labels, an optional trailing dot, then '/'.
# The optional 'www.' is greedy, so it is left out of the domain only when at
# least two labels remain without it.
LOG_DOMAIN_PATTERN = f"^https?(?::|%3A)//(?:www\\.)?({_LABEL}(?:\\.{_LABEL})++)\\.?/"

# The heuristic's two steps: a run of a-z, '.', '-' not starting with h, p, s
# or t; then, inside it, a letter followed by anything but 'w' or '.'.
HEURISTIC_RUN = "[a-gi-oqru-z.-][a-z.-]*"
HEURISTIC_NAME = "[a-z][a-vx-z-][a-z.-]*"

# scheme '://' authority, the authority ending at '/', '?', '#' or the end.
_AUTHORITY = "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_decode(text: Column | str) -> Column:
    """Percent-decode as UTF-8, keeping the raw text where decoding fails."""
    t = _col(text)
    return _keep_raw_on_failure(t, F.try_url_decode(t))


def _keep_raw_on_failure(raw: Column, decoded: Column) -> Column:
    # Escapes that do not form valid UTF-8 decode to U+FFFD; keep the raw text then,
    # but not when all those characters were in it, as such or escaped.
    failed = decoded.contains("\ufffd") & (
        F.regexp_count(decoded, F.lit("\ufffd")) > F.regexp_count(raw, F.lit("(?i)%EF%BF%BD|\ufffd")))
    return F.when(failed, raw).otherwise(F.coalesce(decoded, raw))


def _prepared(url: Column) -> Column:
    return F.concat(F.replace(url, F.lit("%2F"), F.lit("/")), F.lit("/"))


def matched_log_domain(url: Column | str) -> Column:
    """The grammar's domain match, undecoded; '' when the URL does not match."""
    return F.regexp_extract(_prepared(_col(url)), LOG_DOMAIN_PATTERN, 1)


def raw_log_domain(url: Column | str) -> Column:
    """The domain as matched by the grammar, undecoded; null when no match."""
    return F.nullif(matched_log_domain(url), F.lit(""))


def log_domain(url: Column | str) -> Column:
    """The decoded domain of a URL by the project's grammar; null when the URL
    is null or does not match (ports, credentials, '?' after the host, ...).

    One expression for use inside higher-order functions; on a plain column
    :func:`with_log_domain` evaluates the pattern once per row.
    """
    return percent_decode(raw_log_domain(url))


def with_log_domain(df: DataFrame, url: str, out: str = "domain", keep_unmatched: bool = True) -> DataFrame:
    """Add the decoded domain of column ``url`` as ``out``.

    The anchored pattern is matched through a generator (``explode`` of its
    at most one match), which Catalyst cannot inline into pushed-down filters,
    so the pattern runs once per row; rows without a match get a null domain,
    or are dropped when ``keep_unmatched`` is false.  Decoding runs in its own
    projection.
    """
    raw, dec = f"_{out}_raw", f"_{out}_dec"
    found = F.regexp_extract_all(_prepared(F.col(url)), F.lit(LOG_DOMAIN_PATTERN), 1)
    gen = F.explode_outer(found) if keep_unmatched else F.explode(found)
    matched = df.select("*", gen.alias(raw))
    decoded = matched.withColumn(dec, F.try_url_decode(F.col(raw)))
    return decoded.withColumn(out, _keep_raw_on_failure(F.col(raw), F.col(dec))).drop(raw, dec)


def log_domains_of(visits: Column, field: str = "url") -> Column:
    """Decoded domains of every element of an array of structs with a URL
    field, in order; null elements where the URL does not match."""
    # Each stage reads the previous array once, so the pattern and the decoder
    # run once per element (lambdas get no common-subexpression elimination).
    matches = F.transform(visits, lambda v: matched_log_domain(v[field]))
    raw = F.transform(matches, lambda m: F.nullif(m, F.lit("")))
    pairs = F.transform(raw, lambda r: F.struct(r.alias("raw"), F.try_url_decode(r).alias("dec")))
    return F.transform(pairs, lambda p: _keep_raw_on_failure(p["raw"], p["dec"]))


def heuristic_domain(url: Column | str) -> Column:
    """The two-step character heuristic; '' when a step finds nothing."""
    run = F.regexp_extract(_col(url), HEURISTIC_RUN, 0)
    return F.coalesce(F.regexp_extract(run, HEURISTIC_NAME, 0), F.lit(""))


def url_host(url: Column | str) -> Column:
    """Host of ``scheme://[userinfo@]host[:port]...``; null when there is no
    authority or the host has characters other than ASCII letters, digits,
    '-' and '.'."""
    u = _col(url)
    authority = F.when(u.rlike(_AUTHORITY), F.regexp_extract(u, _AUTHORITY, 1))
    host = F.regexp_replace(F.regexp_replace(authority, "^.*@", ""), ":[0-9]+$", "")
    return F.when((host != "") & host.rlike(r"^[A-Za-z0-9.-]+\z"), host)
