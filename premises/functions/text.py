"""String standardisation for addresses, license numbers and keys.

All helpers are built-in column expressions, so they run in generated code
on the executors. ``strip`` means removing any Unicode white space from both
ends; Spark's ``trim`` removes only the space character.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Values that count as blank, by use.
BLANK_BASIC = (None, "", " ")  # MAT flag field; a license not yet enriched
BLANK_WITH_NONE = (None, "", " ", "None")  # unit fields; proposed addresses
BLANK_LICENSE_FLAG = (None, "", " ", "None", "no")  # a license's flag field

# Characters trimmed from the ends of keys on each side of a comparison.
LICENSE_ADDRESS_EDGES = "(',)\""
LICENSE_CITY_EDGES = "(,)"
ADDRESS_KEY_EDGES = "(,)\""

# Every character with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space.

    Trimming looks at the ends only; a regular expression would search the whole text.
    """
    return trim_chars(col, WHITE_SPACE)


def is_blank(col: Column | str, blanks: Iterable[str | None] = BLANK_BASIC) -> Column:
    """True for NULL (when listed) and for the listed text values; never NULL."""
    blanks = tuple(blanks)
    values = [b for b in blanks if b is not None]
    c = _c(col)
    test = c.isin(values) if values else F.lit(False)
    if None in blanks:
        # Never NULL as it stands, and a plain OR of IS NULL and IN can be
        # pushed into the Parquet scan.
        return c.isNull() | test
    return F.coalesce(test, F.lit(False))


def blank_to_empty(col: Column | str, blanks: Iterable[str | None] = BLANK_WITH_NONE) -> Column:
    """Map blank values to ``''``; other values pass through."""
    return F.when(is_blank(col, blanks), F.lit("")).otherwise(_c(col))


def to_yes_no(col: Column | str, blanks: Iterable[str | None] = BLANK_BASIC) -> Column:
    """``'no'`` for blank values, ``'yes'`` for anything else."""
    return F.when(is_blank(col, blanks), F.lit("no")).otherwise(F.lit("yes"))


def strip_parenthetical(col: Column | str) -> Column:
    """Cut before the last ``(`` and strip: ``'A (B) (C)'`` gives ``'A (B)'``."""
    return strip(F.regexp_replace(_c(col), r"\([^(]*$", ""))


def remove_apostrophes(col: Column | str) -> Column:
    return F.translate(_c(col), "'", "")


def halve_double_spaces(col: Column | str, passes: int = 2) -> Column:
    """Replace every double space by one space, ``passes`` times over.

    Two passes turn runs of two to four spaces into one, but longer runs into
    more than one; the address ids depend on exactly this behaviour.
    """
    c = _c(col)
    for _ in range(passes):
        c = F.replace(c, F.lit("  "), F.lit(" "))
    return c


def trim_chars(col: Column | str, chars: str) -> Column:
    """Remove any of ``chars`` from both ends."""
    return F.btrim(_c(col), F.lit(chars))


def unit_label(unit_type: Column | str, unit_id: Column | str) -> Column:
    """``'<type> <id>'`` of the blank-normalised unit fields, stripped and with
    double spaces halved twice: (``STE``, ``4``) gives ``STE 4``."""
    joined = F.concat(blank_to_empty(unit_type), F.lit(" "), blank_to_empty(unit_id))
    return halve_double_spaces(strip(joined))


def street_label(full_add: Column | str, unit_type: Column | str, whole_word: bool = False) -> Column:
    """Street part of a full address.

    Drop the first space-separated token and strip; when the unit type is not
    blank, cut at its first occurrence and strip (a plain substring by
    default, so ``N STEWART ST STE 4`` with ``STE`` gives ``N``; a whole word
    with ``whole_word``); cut at the first ``#`` and strip; remove
    apostrophes. NULL when the text holds no space.
    """
    fa = _c(full_add)
    ut = _c(unit_type)
    # Everything after the first space.
    after = F.when(F.instr(fa, " ") > 0, F.substr(fa, F.instr(fa, " ") + 1))
    street = strip(after)
    if whole_word:
        pattern = F.concat(F.lit(r"(?:^|\s)\Q"), ut, F.lit(r"\E(?:\s|$).*$"))
        cut = strip(F.regexp_replace(street, pattern, F.lit("")))
    else:
        cut = strip(F.call_function("substring_index", street, ut, F.lit(1)))
    street = F.when(is_blank(ut, BLANK_WITH_NONE), street).otherwise(cut)
    street = strip(F.substring_index(street, "#", 1))
    return remove_apostrophes(street)


def address_id(cell: Column | str, number: Column | str, unit: Column | str) -> Column:
    """``cell_number_unit``: trailing ``_`` removed, then spaces turned into
    ``_``, then stripped. NULL parts count as ``''``."""
    joined = F.concat_ws("_", F.coalesce(_c(cell), F.lit("")), F.coalesce(_c(number), F.lit("")), F.coalesce(_c(unit), F.lit("")))
    no_tail = F.rtrim(joined, F.lit("_"))
    return strip(F.translate(no_tail, " ", "_"))


def join_key(*parts: Column) -> Column:
    """Join parts with one space, skipping NULL parts; NULL when all are NULL."""
    any_present = parts[0].isNotNull()
    for p in parts[1:]:
        any_present = any_present | p.isNotNull()
    return F.when(any_present, F.concat_ws(" ", *parts))


def address_city_key(address: Column | str, city: Column | str) -> Column:
    """Address-list pair key: address and city joined by one space, ``( , ) "``
    trimmed from both ends, double spaces halved twice."""
    return halve_double_spaces(trim_chars(join_key(_c(address), _c(city)), ADDRESS_KEY_EDGES))


def license_address_key(address: Column | str) -> Column:
    """License-side address key: ``( ' , ) "`` trimmed from both ends, every
    apostrophe removed; case kept."""
    return remove_apostrophes(trim_chars(address, LICENSE_ADDRESS_EDGES))


def license_city_key(city: Column | str) -> Column:
    return trim_chars(city, LICENSE_CITY_EDGES)


def license_number_key(lic_number: Column | str) -> Column:
    """Published-layer license key: edges ``( ' , ) "`` trimmed, apostrophes removed."""
    return license_address_key(lic_number)


def upper_strip(col: Column | str) -> Column:
    return F.upper(strip(col))


def code_prefix(col: Column | str, n: int = 2) -> Column:
    """Upper-cased first ``n`` characters after stripping: the license type."""
    return F.upper(F.substring(strip(col), 1, n))


def normalize_strings(df: DataFrame, upper: bool = False) -> DataFrame:
    """Strip (and optionally upper-case) every string column; others pass."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            c = strip(F.col(f.name))
            cols.append((F.upper(c) if upper else c).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)
