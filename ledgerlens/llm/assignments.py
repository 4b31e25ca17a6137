"""Extract literal assignments from source code and configuration, with constant propagation.

The lexer handles syntax common to most languages: ``name = value`` with ``=``, ``:=``, ``+=``,
``=>``, ``<-`` or ``:``; quoted, dotted and typed names; ``<name>value</name>``; and concatenations
of string literals and variables. It needs no file type and skips unrecognised text.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

_TARGET = re.compile(
    r"""
    (?<![\w.]) (?P<name> [A-Za-z_] [\w.]*+ (?:-[\w.]++){0,8}+ )
    (?: (?P<tag> > ) (?= [^<>\s]++ </ (?P=name) > )
      | ["']?\]? (?: [ \t]*+ : [ \t]*+ [A-Za-z&][\w.\[\]]{0,30}+ (?= [ \t]++ =[^=] ) )?
        [ \t]*+ (?P<operator> := | \+= | => | <- | =(?!=) | :(?![:/]) ) [ \t]*+ )
    """,
    re.ASCII | re.VERBOSE,
)
_TERM = re.compile(
    r"""
      [rbuRBU@]{0,2} (?: (?P<triple> \"\"\"|'''|` ) (?P<block> (?s:.*?) ) (?P=triple)
                       | " (?P<double> (?:[^"\\\n]++|\\.)*+ ) "
                       | ' (?P<single> (?:[^'\\\n]++|\\.)*+ ) ' )
    | (?P<bare> \$\{[\w.]++\} | [^\s,;&"'`()<>{}\[\]]++ ) (?P<call> [(\[] )?
    """,
    re.ASCII | re.VERBOSE,
)
_PLUS = re.compile(r"[ \t]*+\+\s*+")
_VARIABLE = re.compile(r"\$\{?([\w.]+)\}?", re.ASCII)
# An unquoted word after a colon is a value only if it ends the entry; otherwise it is prose.
_ENTRY_END = re.compile(r"[ \t]*+(?:[#;}\r\n]|,[ \t]*+(?:[\r\n]|[\w\"'-]++:)|\Z)")


@dataclass(eq=False)
class Constant:
    """A statically known string: a literal or a concatenation of constants."""

    length: int
    characters: frozenset[str]
    span: tuple[int, int] | None = None
    parts: list["Constant"] = field(default_factory=list)

    @classmethod
    def sum_of(cls, parts: list["Constant"]) -> "Constant":
        if len(parts) == 1:
            return parts[0]
        characters = frozenset().union(*(part.characters for part in parts))
        return cls(sum(part.length for part in parts), characters, parts=parts)

    def literals(self, seen: set["Constant"]) -> Iterator[tuple[int, int]]:
        """Yield the spans of this constant's non-empty literals, skipping constants in ``seen``."""
        stack = [self]
        while stack:
            constant = stack.pop()
            if constant not in seen:
                seen.add(constant)
                stack += constant.parts
                if constant.span and constant.length:
                    yield constant.span


def find_assignments(text: str) -> Iterator[tuple[str, Constant]]:
    """Yield ``(name, constant)`` for each constant assignment, in source order."""
    symbols: dict[str, Constant | None] = {}
    position = 0
    while target := _TARGET.search(text, position):
        name = target["name"]
        parts, position = _parse_terms(text, target, symbols)
        if target["operator"] == "+=":
            parts.insert(0, symbols.get(name))
        constants = [part for part in parts if part]
        symbols[name] = Constant.sum_of(constants) if constants else None
        if constants:
            yield name, symbols[name]


def _parse_terms(
    text: str, target: re.Match, symbols: dict[str, Constant | None]
) -> tuple[list[Constant | None], int]:
    """Return the terms assigned to a target (None if not constant) and the next search position."""
    parts = []
    position = target.end()
    resume_position = target.end()
    while (term := _TERM.match(text, position)) and not term["call"]:
        kind = term.lastgroup
        value, is_bare = term[kind], kind == "bare"
        variable = _VARIABLE.fullmatch(value)
        if is_bare and not parts:
            # Skip only unquoted values: quoted ones, e.g. connection strings, may nest assignments.
            resume_position = term.end()
        if variable or (is_bare and value in symbols):
            parts.append(symbols.get(variable[1] if variable else value))
        elif (
            is_bare
            and target["operator"] == ":"
            and not _ENTRY_END.match(text, term.end())
        ):
            break
        else:
            parts.append(Constant(len(value), frozenset(value), term.span(kind)))
        if not (plus := _PLUS.match(text, term.end())):
            break
        position = plus.end()
    return parts, resume_position
