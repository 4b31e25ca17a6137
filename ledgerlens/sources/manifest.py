"""Parse the manifest, which maps source files to tables and header codes to column names."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Source:
    """A loadable manifest entry. Its file's header cells have the format ``<key>-<code>``.

    Attributes:
        local_times: also parse timestamps formatted as ``5/6/2025`` or ``06.05.2025 14:30``.
        not_times: columns excluded from timestamp parsing despite their timestamp-like names.
        infer_types: infer types for columns whose type is not determined by their name.
    """

    key: str
    table: str
    file: str
    columns: Mapping[str, str] = field(hash=False)
    local_times: bool = False
    not_times: tuple[str, ...] = ()
    infer_types: bool = False

    def decode(self, header_cell: str) -> str:
        """Map a header cell to its column name, or return it unchanged if it has no mapping."""
        key, hyphen, code = header_cell.partition("-")
        return (
            self.columns.get(code, header_cell)
            if hyphen and key == self.key
            else header_cell
        )

    def column_names(self, header: Iterable[str]) -> list[str]:
        """Decode header cells before trimming them, so whitespace-padded codes stay unmapped."""
        return [self.decode(cell).strip() for cell in header]


def parse_sources(manifest: Mapping[str, object]) -> list[Source]:
    """Return the entries with an all-digit key and a column mapping, in manifest order.

    Other entries are comments or describe derived tables.
    """
    return [
        Source(
            key,
            entry["table"],
            entry["file"],
            entry["columns"],
            entry.get("local_times", False),
            tuple(entry.get("not_times", ())),
            entry.get("infer_types", False),
        )
        for key, entry in manifest.items()
        if key.isascii()
        and key.isdigit()
        and isinstance(entry, Mapping)
        and entry.get("columns") is not None
    ]
