"""Split user-supplied SQL scripts and rewrite LIKE operands. Parsing is delegated to Spark."""

from __future__ import annotations

import re
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_TOKEN_PATTERN = re.compile(
    r"""
    (?P<blank> \s+ | --[^\n]* )
    | \b[rR] (?: '[^']*' | "[^"]*" )
    | '(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | `[^`]*`
    | /\* | .
    """,
    re.VERBOSE | re.DOTALL,
)
_COMMENT_TOKEN_PATTERN = re.compile(r"/\*|\*/|.", re.DOTALL)


def split_statements(script: str) -> list[str]:
    """Split a script on semicolons outside quotes and comments, skipping comment-only statements."""
    statements = []
    start = 0
    pos = 0
    comment_depth = 0
    has_code = False
    while pos < len(script):
        token = (_COMMENT_TOKEN_PATTERN if comment_depth else _TOKEN_PATTERN).match(
            script, pos
        )
        pos = token.end()
        if comment_depth or token[0] == "/*":
            comment_depth += (token[0] == "/*") - (token[0] == "*/")
        elif token[0] == ";":
            statements += [script[start : token.start()].strip()] * has_code
            start, has_code = pos, False
        else:
            has_code |= not token["blank"]
    return statements + [script[start:].strip()] * (has_code or comment_depth > 0)


def wrap_like_operands(
    spark: SparkSession, query: str, prefix: str, suffix: str
) -> str:
    """Wrap both operands of every LIKE in ``prefix`` and ``suffix``, using Spark's parser offsets."""
    plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(query)
    edits = set()
    for operand in _find_like_operands(plan):
        start = operand.origin().startIndex().get()
        stop = operand.origin().stopIndex().get()
        edits |= {(start, stop, prefix), (stop + 1, start, suffix)}
    for pos, _, text in sorted(edits, reverse=True):
        query = query[:pos] + text + query[pos:]
    return query


def _find_like_operands(plan: JavaObject) -> Iterator[JavaObject]:
    for child_plan in _seq_to_list(plan.children()) + _seq_to_list(
        plan.innerChildren()
    ):
        yield from _find_like_operands(child_plan)
    expressions = _seq_to_list(plan.expressions())
    for expression in expressions:
        children = _seq_to_list(expression.children())
        expressions += children
        if expression.nodeName() in ("Like", "ILike"):
            yield from children


def _seq_to_list(seq: JavaObject) -> list[JavaObject]:
    return [seq.apply(i) for i in range(seq.size())]
