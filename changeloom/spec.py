"""Declared shapes of change feeds and keyed targets.

A feed declares the row columns it reads from the change envelope, in order.
Fields bind by exact name; undeclared JSON fields are ignored and absent ones
read as NULL. Row columns are ``INT``, ``BIGINT`` or ``STRING``, which is what
the captured tables use.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

SPARK_TYPES = {"INT": "int", "BIGINT": "bigint", "STRING": "string"}


@dataclass(frozen=True)
class Column:
    name: str
    type: str  # one of SPARK_TYPES

    def __post_init__(self):
        if self.type not in SPARK_TYPES:
            raise ValueError(f"unsupported column type {self.type!r} for {self.name!r}")


@dataclass(frozen=True)
class FeedSpec:
    """A change feed: which archive or topic, and which row columns it declares."""

    name: str
    topic: str
    columns: tuple[Column, ...]
    key: str = "id"
    schema_include: bool = True
    options: dict = field(default_factory=dict, hash=False, compare=False)
    #: Whether changes are ordered by their position in the source's log, which every record must then name.
    positioned: bool = False

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def only(self, *names: str) -> "FeedSpec":
        """The same feed declaring a subset of its columns, in the given order."""
        by_name = {c.name: c for c in self.columns}
        return FeedSpec(self.name, self.topic, tuple(by_name[n] for n in names),
                        self.key, self.schema_include, self.options, self.positioned)


def agree(feeds: Sequence[FeedSpec]) -> bool:
    """Whether feeds have the same key, and columns of one name, whatever its case, are declared alike."""
    seen: dict[str, Column] = {}
    return len({f.key for f in feeds}) == 1 and all(seen.setdefault(c.name.lower(), c) == c for f in feeds for c in f.columns)


def together(feeds: Sequence[FeedSpec]) -> FeedSpec:
    """A feed that declares the columns of all ``feeds``, which must :func:`agree`, and has the rules of each."""
    if not agree(feeds):
        raise ValueError(f"feeds {[f.name for f in feeds]} do not agree in their key or columns")
    return replace(feeds[0], columns=tuple(dict.fromkeys(c for f in feeds for c in f.columns)),
                   schema_include=any(f.schema_include for f in feeds), positioned=any(f.positioned for f in feeds))


def int_cols(*names: str) -> tuple[Column, ...]:
    return tuple(Column(n, "INT") for n in names)


def cols(*pairs: tuple[str, str]) -> tuple[Column, ...]:
    return tuple(Column(n, t) for n, t in pairs)
