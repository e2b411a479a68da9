"""Score licence families and the SPDX expressions that combine them with AND, OR and WITH."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

UNKNOWN = "unknown"

# Restrictiveness of each licence family, from 0 (unrestricted) to 1 (no reuse).
RESTRICTION_SCORES = {
    "public-domain": 0.0,
    "mit": 0.1,
    "bsd": 0.1,
    "isc": 0.1,
    "apache": 0.15,
    "cc-by": 0.2,
    "mpl": 0.4,
    "epl": 0.4,
    "lgpl": 0.45,
    "cc-by-sa": 0.5,
    "gfdl": 0.5,
    "gpl": 0.6,
    "agpl": 0.7,
    UNKNOWN: 0.75,
    "cc-by-nd": 0.8,
    "cc-by-nc": 0.85,
    "reserved": 1.0,
    "proprietary": 1.0,
}
# Identifiers that do not begin with the name of their family.
ALIASES = {"cc0": "public-domain", "unlicense": "public-domain", "0bsd": "bsd"}
# An exception grants extra rights, so it scales the licence's restriction score by this factor.
EXCEPTION_FACTOR = 0.75
# Matches SPDX exception identifiers, such as Classpath-exception-2.0 and Linux-syscall-note.
EXCEPTION_PATTERN = re.compile(r".+-(?:exception|syscall-note)(?![a-z])")

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
TOKEN_PATTERN = re.compile(
    r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.:+-]*)(?i: or (?:any )?later\b)?"
)
FAMILY_PATTERN = re.compile(
    "({})(?![a-z])".format(
        "|".join(sorted([*RESTRICTION_SCORES, *ALIASES], key=len, reverse=True))
    )
)


class LicenceTerms(NamedTuple):
    """The licence families in an expression, and the lowest restriction score that satisfies it."""

    labels: frozenset[str]
    score: float


class MalformedExpressionError(ValueError):
    """Raised when a licence expression has unbalanced parentheses or misplaced operators."""


def get_licence_terms(identifier: str) -> LicenceTerms:
    """Return the terms for a lower-case licence identifier or family name."""
    match = FAMILY_PATTERN.match(identifier)
    family = ALIASES.get(match[1], match[1]) if match else UNKNOWN
    return LicenceTerms(frozenset([family]), RESTRICTION_SCORES[family])


def parse_expression(text: str, start: int) -> tuple[LicenceTerms, int]:
    """Evaluate the SPDX expression at offset `start` and return its terms and end offset.

    OR takes the lower restriction score and AND the higher, but an unknown identifier never lowers
    a score, either as an OR operand or after WITH. "Or later" is treated as part of the preceding
    identifier. A malformed expression evaluates to `unknown`.
    """
    matches = list(_tokenize(text, start))
    end = matches[-1].end() if matches else start
    try:
        return (
            _evaluate_postfix(_to_postfix([match[1].lower() for match in matches])),
            end,
        )
    except MalformedExpressionError:
        return get_licence_terms(UNKNOWN), end


def _tokenize(text: str, position: int) -> Iterator[re.Match]:
    """Yield token matches until the line ends or free text follows a complete operand."""
    after_operand, depth = False, 0
    while match := TOKEN_PATTERN.match(text, position):
        token = match[1].lower()
        if after_operand and token not in PRECEDENCE and not (token == ")" and depth):
            return
        yield match
        depth += (token == "(") - (token == ")")
        after_operand = token not in PRECEDENCE and token != "("
        position = match.end()


def _to_postfix(tokens: list[str]) -> list[str]:
    """Convert infix tokens to postfix order using Dijkstra's shunting-yard algorithm."""
    output: list[str] = []
    operator_stack: list[str] = []
    for token in tokens:
        if token in PRECEDENCE:
            while (
                operator_stack
                and PRECEDENCE.get(operator_stack[-1], 0) >= PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
        elif token == "(":
            operator_stack.append(token)
        elif token == ")":
            while operator_stack and operator_stack[-1] != "(":
                output.append(operator_stack.pop())
            if not operator_stack:
                raise MalformedExpressionError("A bracket closes that was never opened")
            operator_stack.pop()
        else:
            output.append(token)
    if "(" in operator_stack:
        raise MalformedExpressionError("A bracket stays open")
    return output + operator_stack[::-1]


def _evaluate_postfix(postfix: list[str]) -> LicenceTerms:
    stack: list[LicenceTerms] = []
    for previous, token in pairwise(["", *postfix]):
        if token not in PRECEDENCE:
            stack.append(get_licence_terms(token))
            continue
        if len(stack) < 2:
            raise MalformedExpressionError(f"{token.upper()} lacks an operand")
        right, left = stack.pop(), stack.pop()
        if token == "with":
            exception_applies = (
                EXCEPTION_PATTERN.match(previous)
                and left.score < RESTRICTION_SCORES[UNKNOWN]
            )
            stack.append(
                left._replace(score=left.score * EXCEPTION_FACTOR)
                if exception_applies
                else left
            )
        else:
            min_score, max_score = sorted((left.score, right.score))
            use_min = token == "or" and min_score != RESTRICTION_SCORES[UNKNOWN]
            stack.append(
                LicenceTerms(
                    left.labels | right.labels, min_score if use_min else max_score
                )
            )
    if len(stack) != 1:
        raise MalformedExpressionError("There is no single expression")
    return stack[0]
