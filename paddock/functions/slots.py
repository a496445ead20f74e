"""Repeating groups stored as numbered string columns, such as `chokyo1_basho` to `chokyo3_basho`."""

from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class SlotColumns:
    """A repeating group of columns named `{stem}{number}_{field}`, numbered from 1 to `count`."""

    stem: str
    count: int
    fields: Sequence[str]

    @property
    def numbers(self) -> range:
        return range(1, self.count + 1)

    @property
    def columns(self) -> list[str]:
        return [
            f"{self.stem}{number}_{field}"
            for number in self.numbers
            for field in self.fields
        ]

    def across(self, field: str) -> list[str]:
        """Return the field's column name in each slot."""
        return [f"{self.stem}{number}_{field}" for number in self.numbers]

    def first_with(self, field: str, value: str) -> str:
        """Return SQL for the number of the first slot where `field` equals `value`, or null if none matches."""
        when_clauses = (
            f"WHEN {name} = '{value}' THEN {number}"
            for number, name in enumerate(self.across(field), 1)
        )
        return f"CASE {' '.join(when_clauses)} END"

    def fields_at(self, slot_expr: str) -> dict[str, str]:
        """Return SQL for each field of the slot selected by `slot_expr`. Nulls are not filled from other slots."""
        return {
            field: f"elt({slot_expr}, {', '.join(self.across(field))})"
            for field in self.fields
        }
