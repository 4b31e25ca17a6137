"""Detect and redact credentials using regex patterns and data-flow analysis of literals.

Patterns match secrets that appear next to a sensitive name or have a known format. The lexer covers
the rest: each literal is scored by the names it is assigned to, directly or transitively.
"""

import re
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length
from pyspark.sql.pandas.types import from_arrow_type

from ledgerlens.llm.assignments import Constant, find_assignments
from ledgerlens.llm.workers import map_texts

# Finding kind -> (regex whose capture group is the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
LITERAL = "literal"
KINDS = [*PATTERNS, LITERAL]

# Confidence that an identifier holds a secret. Patterns match its lowercase snake_case form.
_SENSITIVE_NAMES = {
    r"passw(or)?d|pass_?phrase|secret|credential": 1.0,
    r"(api|access|auth|private|signing|encryption|master|license)_?key": 1.0,
    r"token(_|$)|(^|_)(pwd|pass|authorization|bearer)(_|$)": 0.9,
    r"(^|_)(auth|dsn|salt)(_|$)|conn(ection)?_?str": 0.7,
    r"(^|_)key$": 0.55,
}
# Suffixes of identifiers that hold metadata about a secret rather than the secret itself.
_METADATA_SUFFIX = re.compile(
    r"_(count|dir|env|field|file|header|hint|id|label|length|message|name|path|policy|prompt"
    r"|timeout|type|uri|url)$"
)
# Placeholder values and code references, which are not real secrets.
_PLACEHOLDER = re.compile(
    r"(?i)[<\[{%$].*[>\]})s]|\W+|x+|change_?me|redacted|undefined|required|optional|string"
    r"|(your|example|sample|dummy)[\w -]*|(self|this|config|settings|process|os|env|args)\.[\w.]+"
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_MIN_SECRET_LENGTH = 6


class Finding(NamedTuple):
    """A detected secret and its span in code points (end exclusive).

    ``match_start`` is the offset of the full match: the start of the name for ``assign`` findings,
    and ``start`` for all other kinds. For literals, ``target`` is the assignment target that
    triggered the finding.
    """

    kind: str
    start: int
    end: int
    target: str | None = None
    score: float = 1.0
    match_start: int | None = None


_FIELD_TYPES = [pa.utf8(), pa.int64(), pa.int64(), pa.utf8(), pa.float64(), pa.int64()]
_FINDINGS_TYPE = pa.list_(pa.struct(zip(Finding._fields, _FIELD_TYPES, strict=True)))


def find_secrets(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return each row's ``doc_id`` and the ``findings`` in its full ``text``.

    Findings are sorted by start offset, then by kind. Each pattern yields leftmost, non-overlapping
    matches. A literal is included if it scores at least ``min_score`` and no pattern matched the
    same span. Null text has no findings. Duplicate rows and null ids are scanned like other rows.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(scan(texts, min_score), _FINDINGS_TYPE)

    findings_col = map_texts(
        documents.sparkSession, scan_batch, from_arrow_type(_FINDINGS_TYPE)
    )
    return documents.select("doc_id", findings_col.alias("findings"))


def redact_secrets(
    documents: DataFrame,
    min_score: float = 0.5,
    replacement: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Return all rows with each finding in ``text`` replaced, merging overlapping findings.

    If ``length_column`` exists, it is updated to the new length of each redacted text. Texts with
    no findings, null texts and all other columns are unchanged.
    """
    redact_batch = partial(_redact, min_score=min_score, replacement=replacement)
    redacted = map_texts(documents.sparkSession, redact_batch, "string")
    updates = {"text": coalesce(redacted, "text")}
    if length_column in documents.columns:
        updates[length_column] = coalesce(length(redacted), length_column)
    return documents.withColumns(updates)


def scan(texts: pa.Array, min_score: float) -> list[list[Finding]]:
    """Return the findings for each text, prefiltering candidates with Arrow's regex matcher."""
    findings = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in PATTERNS.items():
        for row, text in _iter_matching_texts(texts, pattern):
            matches = re.finditer(pattern, text, re.ASCII)
            valid = (match for match in matches if len(match[1]) >= min_length)
            findings[row] += [
                Finding(kind, *m.span(1), match_start=m.start()) for m in valid
            ]
    for row, text in _iter_matching_texts(texts, "[=:<]"):
        seen_spans = {(finding.start, finding.end) for finding in findings[row]}
        findings[row] += [
            f
            for f in _find_secret_literals(text, min_score)
            if (f.start, f.end) not in seen_spans
        ]
    for row_findings in findings:
        row_findings.sort(key=lambda f: (f.start, KINDS.index(f.kind), f.end))
    return findings


def _iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    rows = np.flatnonzero(pc.match_substring_regex(texts, pattern)).tolist()
    return ((row, texts[row].as_py()) for row in rows)


def _find_secret_literals(text: str, min_score: float) -> Iterator[Finding]:
    reported: set[Constant] = set()
    for name, constant in find_assignments(text):
        score = _name_score(name) and _name_score(name) * _value_score(constant, text)
        if score and score >= min_score:
            for start, end in constant.literals(reported):
                yield Finding(LITERAL, start, end, name, score, match_start=start)


@lru_cache(maxsize=2**12)
def _name_score(name: str) -> float:
    normalized = "_".join(_NAME_WORD.findall(name)).lower()
    if _METADATA_SUFFIX.search(normalized):
        return 0.0
    return max(
        [s for regex, s in _SENSITIVE_NAMES.items() if re.search(regex, normalized)],
        default=0.0,
    )


def _value_score(constant: Constant, text: str) -> float:
    """Score a plausible secret from 0.5 to 1 by length and character classes; otherwise 0."""
    if constant.length < _MIN_SECRET_LENGTH or len(constant.characters) < 3:
        return 0.0
    if constant.span and _PLACEHOLDER.fullmatch(text, *constant.span):
        return 0.0
    char_classes = {
        (c.islower(), c.isupper(), c.isdigit()) for c in constant.characters
    }
    return 0.5 + 0.1 * (len(char_classes) - 1) + 0.2 * min(constant.length, 24) / 24


def _redact(texts: pa.Array, min_score: float, replacement: str) -> pa.Array:
    """Return the redacted texts, with null for unchanged ones to avoid sending them back."""
    redacted = []
    for text, findings in zip(texts, scan(texts, min_score), strict=True):
        segments, end = [], None
        text = text.as_py() if findings else ""
        for finding in findings:
            if end is None or finding.start > end:
                segments.append(text[end : finding.start])
            end = max(end or 0, finding.end)
        redacted.append(replacement.join([*segments, text[end:]]) if findings else None)
    return pa.array(redacted, pa.string())
