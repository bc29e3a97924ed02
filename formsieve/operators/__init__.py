"""Reusable DataFrame transformations that are not specific to any form."""
