"""Form specification: the visit key, the columns to compare, and how room rows join to submissions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from formsieve.functions.columns import column_range, columns_except

# Columns derived by the library.
VISIT_DAY = "date_visit"
UPLOAD_TIME = "upload_time"
ROOM_NUMBER = "room_number"
SHEET = "sheet"


@dataclass(frozen=True)
class ColumnRange:
    """The columns from ``first`` through ``last``, plus those in ``also``, excluding those in ``ignore``.

    New questions within the range are picked up without a config change.
    """

    first: str
    last: str
    ignore: Sequence[str] = ()
    also: Sequence[str] = ()

    def resolve(self, columns: Sequence[str]) -> list[str]:
        """Return the names in ``columns`` that this range selects."""
        selected = {*column_range(columns, self.first, self.last), *self.also}
        return columns_except(
            (name for name in columns if name in selected), self.ignore
        )


@dataclass(frozen=True)
class Label:
    """A human-readable column ``name``, derived from the coded ``column``."""

    name: str
    column: str
    codes: Mapping[int | str, str]


@dataclass(frozen=True)
class RoomSheet:
    """A child table with one row per room observed during a visit.

    Each branch of the form has its own room question, so the first populated one determines the
    room's location. ``branches`` maps those columns, in priority order, to the labels they imply.
    ``constants`` are labels that apply to the whole sheet.
    """

    name: str
    branches: Mapping[str, Mapping[str, str]]
    constants: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class FormSpec:
    """Configuration for auditing and cleaning one form.

    Attributes:
        sheet: the submissions table.
        labels: coded columns whose labels, together with the visit date, form the visit key.
        visit_time: the column from which the visit date is derived.
        compared: the columns that should match across duplicate submissions of a visit.
        room_sheets: child tables that receive cascading deletes and are audited and cleaned.
        room_compared: the columns of the unioned room sheets that should match across entries for a room.
        room_metadata: submission columns that are repeated in each room sheet and excluded from the union.
        other_sheets: tables that pass through cleaning unchanged.
        account: columns in every sheet that prefix the visit key and the room key, such as a site.
        scope: columns in every sheet within which ids are unique, such as a file. They prefix every
            key, and rows are never joined across scopes.
        index: the row id in every sheet: an increasing integer that is unique within the scope.
    """

    sheet: str
    labels: Sequence[Label]
    visit_time: str
    compared: ColumnRange
    room_sheets: Sequence[RoomSheet] = ()
    room_compared: ColumnRange | None = None
    room_metadata: ColumnRange | None = None
    other_sheets: Sequence[str] = ()
    account: Sequence[str] = ()
    scope: Sequence[str] = ()
    index: str = "_index"
    uuid: str = "_uuid"
    submission_time: str = "_submission_time"
    parent_index: str = "_parent_index"
    parent_uuid: str = "_submission__uuid"
    parent_submission_time: str = "_submission__submission_time"

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> "FormSpec":
        """Build a spec from parsed JSON whose keys are the attribute names."""
        fields = dict(config)
        fields["labels"] = [_label_from_dict(**label) for label in fields["labels"]]
        fields["room_sheets"] = [
            RoomSheet(**sheet) for sheet in fields.get("room_sheets", ())
        ]
        for name in ("compared", "room_compared", "room_metadata"):
            if fields.get(name):
                fields[name] = ColumnRange(**fields[name])
        return cls(**fields)

    def within(self, column: str) -> "FormSpec":
        """Return this spec with its ids also scoped by ``column``."""
        return (
            self if column in self.scope else replace(self, scope=[column, *self.scope])
        )

    @property
    def label_names(self) -> list[str]:
        return [label.name for label in self.labels]

    @property
    def room_sheet_names(self) -> list[str]:
        return [sheet.name for sheet in self.room_sheets]

    @property
    def linked_sheets(self) -> list[str]:
        """The names of the submissions sheet and its room sheets."""
        return [self.sheet, *self.room_sheet_names]

    @property
    def all_sheets(self) -> list[str]:
        return [*self.linked_sheets, *self.other_sheets]

    @property
    def ward(self) -> list[str]:
        return [*self.scope, *self.account, *self.label_names]

    @property
    def visit_key(self) -> list[str]:
        """The ward and visit date columns. Each key should have one submission."""
        return [*self.ward, VISIT_DAY]

    @property
    def room_key(self) -> list[str]:
        """The visit key plus the room number. Each key should have one entry."""
        return [*self.visit_key, ROOM_NUMBER]

    @property
    def row_id(self) -> list[str]:
        """The primary key of a row within its sheet."""
        return [*self.scope, self.index]

    @property
    def room_id(self) -> list[str]:
        """The primary key of a row in the unioned room sheets."""
        return [SHEET, *self.row_id]

    @property
    def parent_id(self) -> list[str]:
        """The foreign key from a room row to its submission."""
        return [*self.scope, self.parent_index]

    @property
    def parent_link(self) -> dict[str, str]:
        """Room foreign key columns mapped to the submission columns they reference."""
        return dict(zip(self.parent_id, self.row_id))

    @property
    def room_slot(self) -> list[str]:
        """The key of a room within one submission: the parent id plus the room number."""
        return [*self.parent_id, ROOM_NUMBER]

    def needed_columns(self, sheet: str) -> list[str]:
        """Return the key and id columns required to audit or clean ``sheet``."""
        common_columns = [*self.scope, *self.account, self.index]
        if sheet == self.sheet:
            coded_columns = [label.column for label in self.labels]
            return [
                *common_columns,
                *coded_columns,
                self.visit_time,
                self.uuid,
                self.submission_time,
            ]
        for room_sheet in self.room_sheets:
            if sheet == room_sheet.name:
                return [
                    *common_columns,
                    *room_sheet.branches,
                    self.parent_index,
                    self.parent_uuid,
                ]
        return list(self.scope)


def _label_from_dict(name: str, column: str, codes: Mapping[str, str]) -> Label:
    """Build a label. JSON keys are always strings, so codes are cast to int if they all look like integers."""
    if all(code.removeprefix("-").isdecimal() for code in codes):
        return Label(name, column, {int(code): label for code, label in codes.items()})
    return Label(name, column, codes)
