"""Normalisation of column names and place names."""

from __future__ import annotations

import re
import unicodedata
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches characters that are not allowed in a normalised column name.
_INVALID_NAME_CHARS = "[^a-z0-9_]"
_FOLD_FROM = ascii_uppercase + " "
_FOLD_TO = ascii_lowercase + "_"


def tidy_name(header: str) -> str:
    """A header as a column name: `Days for shipping (real)` gives `days_for_shipping_real`."""
    return re.sub(
        _INVALID_NAME_CHARS,
        "",
        header.strip().translate(str.maketrans(_FOLD_FROM, _FOLD_TO)),
    )


def tidy_header(header: Column) -> Column:
    """Apply the same normalisation as `tidy_name` to a column of header strings."""
    stripped = F.regexp_replace(header, r"(?U)\A\s+|\s+\z", "")
    return F.regexp_replace(
        F.translate(stripped, _FOLD_FROM, _FOLD_TO), _INVALID_NAME_CHARS, ""
    )


def name_key(name: Column) -> Column:
    """Normalise a place or mode name by removing accents, lowercasing and trimming spaces.

    Spark has no Unicode decomposition, so this uses a Python UDF. Apply it to distinct names
    rather than to every order line.
    """

    def normalise(text):
        if text is None:
            return None
        base_chars = (
            c
            for c in unicodedata.normalize("NFD", text)
            if not unicodedata.category(c).startswith("M")
        )
        return "".join(base_chars).lower().strip(" ")

    return F.udf(normalise, "string", useArrow=True)(name)
