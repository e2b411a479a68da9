"""Detect known credential formats by regex, and unknown ones by their low token efficiency.

A BPE vocabulary averages three or four characters per token on natural language or code, but fewer
than two on random strings. This detects keys from any vendor without flagging long identifiers,
which are false positives for a character-entropy test.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmine.llm.documents import broadcast_model, apply_text_udf, sanitize_text
from tillmine.llm.vocabularies import load_ranks

Span = tuple[str, int, int]

SCAN_SCHEMA = (
    "struct<spans:array<struct<kind:string,start:bigint,end:bigint>>,redacted:string>"
)
RANDOM_KIND = "random"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Secret kind -> (pattern, capture group holding the secret, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (re.compile(ASSIGNMENT_PATTERN), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}

# Strings that look random but are not secrets.
ALLOWLIST_PATTERN = re.compile(
    r"""
      (?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})                 # UUID
    | (?:md5|sha1|sha256|sha384|sha512)-[A-Za-z0-9+/]+                 # integrity digest
    | (?<![A-Za-z0-9]) (?:
          (?i:(?:0x)?(?:[0-9a-f]{8}){4,16})                            # MD5 to SHA-512
        | [0-7][0-9A-HJKMNP-TV-Z]{25}                                  # ULID
        | Qm[1-9A-HJ-NP-Za-km-z]{44}                                   # IPFS content id
        | [A-Z]{2}[0-9]{2}[A-Z]{0,4}[0-9]{10,26}                       # IBAN
        | [0-9]+(?:T[0-9]+Z?)?                                         # number, date or time
      ) (?![A-Za-z0-9])
    """,
    re.VERBOSE,
)
# Prefixes that immediately precede embedded data or a labelled digest.
ALLOWLIST_PREFIX_PATTERN = re.compile(
    r"(?i)(?:;base64,|(?<![a-z])(?:md5|sha-?[0-9]+|checksum|digest|etag|commit|uuid)"
    r"""["':= ]{1,4})\Z"""
)
PREFIX_LOOKBACK_CHARS = 16
# The characters-per-token threshold is scaled for three alphabets: single-case letters, which merge
# well even when random; delimited words, which may just be rare; and any other punctuation.
ALPHABET_FACTORS = (
    (re.compile(r"[a-z]+|[A-Z]+"), 1.12),
    (re.compile(r"[_/-]*(?:(?:[A-Z]?[a-z]+|[A-Z]+)(?:[_/-]+|\Z))+"), 0.8),
)
PUNCTUATED_FACTOR = 0.85
# Candidate character sets, widest first. A non-random run is rescanned with the next set.
KEY_CHARACTERS = ("A-Za-z0-9+/_-", "A-Za-z0-9+_-", "A-Za-z0-9")
QUOTED_PATTERN = re.compile(r"""(["'`]?)(.*?)\1""")


def scan_secrets(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    vocabulary: str | None = None,
    min_length: int = 20,
    max_chars_per_token: float = 1.8,
    mark: str = "<secret>",
    whole_matches: bool = False,
) -> DataFrame:
    """Detect and redact secrets, returning `(doc_id, spans, redacted)` per row without a shuffle.

    `spans` lists the `(kind, start, end)` of every secret, sorted by start and then kind. Offsets
    are zero-based code points with an exclusive end. `assign` is a value assigned to a password,
    token or key, `access` is a cloud access key id, and `hex` is a long hexadecimal string; these
    may overlap. `random` is any other run of at least `min_length` ASCII characters that, after
    removing known digests and identifiers, has at most `max_chars_per_token` (scaled for its
    alphabet) under the tiktoken `vocabulary`. `redacted` is the text with each secret, or group of
    overlapping secrets, replaced by one `mark`. With `whole_matches`, an `assign` span starts at
    its keyword, but only the value is redacted.

    Null or empty text yields no spans and an empty redacted string. Long texts are not truncated.
    Rows with null or duplicate ids are preserved, and empty input returns no rows.
    """
    encoding = broadcast_model(docs.sparkSession, load_ranks(vocabulary))

    def scan(text: str) -> tuple[list[Span], str | None]:
        pattern_spans = list(_find_pattern_spans(text))
        detector = _RandomStringDetector(
            encoding.value, min_length, max_chars_per_token
        )
        random_spans = [
            (RANDOM_KIND, start, end)
            for start, end in detector.spans(text, pattern_spans)
        ]
        secrets = _sort_by_start(pattern_spans + random_spans)
        spans = secrets
        if whole_matches and pattern_spans:
            spans = _sort_by_start(
                [*_find_pattern_spans(text, whole_matches=True), *random_spans]
            )
        return spans, mark.join(_split_around_spans(text, secrets)) if secrets else None

    scanned = docs.select(
        F.col(id_column).alias("doc_id"),
        F.col(text_column).alias("text"),
        apply_text_udf(scan, SCAN_SCHEMA, text_column).alias("scan"),
    )
    redacted = F.coalesce("scan.redacted", sanitize_text("text")).alias("redacted")
    return scanned.select("doc_id", "scan.spans", redacted)


def _sort_by_start(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: span[1])


def _split_around_spans(text: str, spans: list[Span]) -> Iterator[str]:
    """Yield the text before, between and after groups of overlapping spans."""
    cursor = 0
    for _, start, end in spans:
        if start >= cursor:
            yield text[cursor:start]
        cursor = max(cursor, end)
    yield text[cursor:]


def _find_pattern_spans(text: str, whole_matches: bool = False) -> Iterator[Span]:
    for kind, (pattern, group, min_length) in SECRET_PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[group]) >= min_length:
                yield kind, *match.span(0 if whole_matches else group)


class _RandomStringDetector(NamedTuple):
    encoding: tiktoken.Encoding
    min_length: int
    limit: float

    def spans(self, text: str, pattern_spans: list[Span]) -> Iterator[tuple[int, int]]:
        """Yield random-string spans that are neither allowlisted nor covered by `pattern_spans`."""
        covered = bytearray(len(text))

        def mark_covered(start: int, end: int) -> bool:
            is_new = not all(covered[start:end])
            covered[start:end] = b"\1" * (end - start)
            return is_new

        for _, start, end in pattern_spans:
            mark_covered(start, end)
        for word in self._runs("!-~", text):
            key_spans = []
            for run in self._runs(KEY_CHARACTERS[0], text, *word.span()):
                if _has_allowlisted_prefix(text, run.start()):
                    mark_covered(*run.span())
                    continue
                masked = ALLOWLIST_PATTERN.sub(
                    lambda match: " " * len(match[0]), run[0]
                )
                candidates = (
                    (run.start() + lo, run.start() + hi)
                    for lo, hi in self._keys(masked)
                )
                key_spans += [span for span in candidates if mark_covered(*span)]
                mark_covered(*run.span())
            start, end = QUOTED_PATTERN.fullmatch(text, *word.span()).span(2)
            remainder = "".join(text[i] for i in range(start, end) if not covered[i])
            if self._is_password(
                text[start:end], remainder
            ) and not _has_allowlisted_prefix(text, start):
                key_spans = [(start, end)]
            yield from key_spans

    def _runs(self, charset: str, text: str, *span: int) -> Iterator[re.Match]:
        return re.compile(f"[{charset}]{{{self.min_length},}}").finditer(text, *span)

    def _keys(
        self, text: str, level: int = 0, span: tuple = ()
    ) -> Iterator[tuple[int, int]]:
        for run in self._runs(KEY_CHARACTERS[level], text, *span):
            factors = (
                factor
                for pattern, factor in ALPHABET_FACTORS
                if pattern.fullmatch(run[0])
            )
            factor = next(factors, None)
            if (
                self._is_random(run[0].lower(), factor)
                if factor
                else self._is_random(run[0], 1)
            ):
                yield run.span()
            elif level + 1 < len(KEY_CHARACTERS):
                yield from self._keys(text, level + 1, run.span())

    def _is_password(self, word: str, remainder: str) -> bool:
        """Check that a mixed-case word and its `remainder` outside key runs both look random."""
        n_upper, n_lower = (
            sum(map(predicate, word)) for predicate in (str.isupper, str.islower)
        )
        if 3 * (n_upper + n_lower) < len(word) or 20 * min(n_upper, n_lower) < len(
            word
        ):
            return False
        has_random_remainder = any(map(str.isalnum, remainder)) and self._is_random(
            remainder, 1
        )
        return has_random_remainder and self._is_random(word, PUNCTUATED_FACTOR)

    def _is_random(self, run: str, factor: float) -> bool:
        # BPE merging is quadratic in word length, so encode long runs in chunks.
        chunks = (run[offset : offset + 512] for offset in range(0, len(run), 512))
        tokens = [
            token for chunk in chunks for token in self.encoding.encode_ordinary(chunk)
        ]
        has_diverse_tokens = 2 * len(set(tokens)) > min(len(tokens), 64)
        return has_diverse_tokens and len(run) <= factor * self.limit * len(tokens)


def _has_allowlisted_prefix(text: str, start: int) -> bool:
    return (
        ALLOWLIST_PREFIX_PATTERN.search(
            text, max(start - PREFIX_LOOKBACK_CHARS, 0), start
        )
        is not None
    )
