"""Extract text and metadata from HTML pages and URLs."""

from __future__ import annotations

import html
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmine.functions import ColumnOrName
from tillmine.llm.documents import sanitize_text

# Matches scripts, styles, boilerplate and comments in full, and only the tags of other elements.
NON_CONTENT_PATTERN = re.compile(
    r"<(script|style|nav|footer)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^<>]*>",
    re.I | re.S,
)
# HTML language declarations, in order of precedence.
LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z][\w-]*)""",
    r"""(?i)<meta\b(?=[^<>]*(?:content-language|og:locale["'\s]))"""
    r"""[^<>]*?\scontent\s*=\s*["']?\s*([a-z][\w-]*)""",
)
HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
# Country-code TLDs often register domains at the third level, e.g. example.co.uk.
DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
SUFFIX_PATTERN = r"\.([a-z][a-z0-9-]*)$"


def extract_visible_text(markup: str) -> str:
    """Strip tags and non-content elements from a page, and unescape HTML entities."""
    stripped = NON_CONTENT_PATTERN.sub(" ", markup)
    return re.sub(r"&#?\w{1,32};", lambda match: html.unescape(match[0]), stripped)


def extract_declared_language(markup: ColumnOrName) -> Column:
    """Return the language tag declared in the HTML, or null if there is none."""
    return F.coalesce(
        *(
            _extract_or_null(sanitize_text(markup), pattern)
            for pattern in LANGUAGE_DECLARATION_PATTERNS
        )
    )


def extract_host_parts(url: ColumnOrName) -> Column:
    """Parse a URL or hostname into lowercase `(suffix, domain, host)`; missing parts are null."""
    host = _extract_or_null(F.lower(sanitize_text(url)), HOST_PATTERN)
    return F.struct(
        _extract_or_null(host, SUFFIX_PATTERN).alias("suffix"),
        F.coalesce(_extract_or_null(host, DOMAIN_PATTERN), host).alias("domain"),
        host.alias("host"),
    )


def _extract_or_null(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))
