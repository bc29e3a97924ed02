"""Audit and clean duplicate form submissions and their child rows on Spark."""

from formsieve.spec import ColumnRange, FormSpec, Label, RoomSheet

__all__ = ["ColumnRange", "FormSpec", "Label", "RoomSheet"]
