"""Text cleansing and code standardization as built-in column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at either end: ASCII controls that act as spaces, NEL, and
# every Unicode space separator (no-break, ideographic, line, paragraph ...).
EDGE_SPACE = r"^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$"

# The same white space as a set of characters, for trimming without a regex:
# tab, LF, VT, FF, CR, space, NEL, no-break space, Ogham space mark, the
# spaces U+2000 to U+200A, line and paragraph separators, narrow no-break,
# medium mathematical and ideographic spaces.
WHITESPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")

# Standard labels for the source systems' code values, keyed by the
# cleaned, upper-cased code.
MARITAL_LABELS = {"M": "Married", "S": "Single"}
GENDER_LABELS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINE_LABELS = {"M": "Mainline", "R": "Regional", "S": "Specialty", "T": "Trade"}
MAINTENANCE_LABELS = {"YES": "Yes", "NO": "No"}
COUNTRY_LABELS = {
    "US": "United States", "USA": "United States", "UNITED STATES": "United States",
    "DE": "Germany", "GERMANY": "Germany",
    "GB": "United Kingdom", "UK": "United Kingdom", "UNITED KINGDOM": "United Kingdom",
    "FR": "France", "FRANCE": "France",
    "CA": "Canada", "CANADA": "Canada",
    "AU": "Australia", "AUSTRALIA": "Australia",
    "NL": "Netherlands", "NETHERLANDS": "Netherlands", "THE NETHERLANDS": "Netherlands",
    "ES": "Spain", "SPAIN": "Spain", "ESPAÑA": "Spain",
    "IT": "Italy", "ITALY": "Italy",
    "JP": "Japan", "JAPAN": "Japan",
    "BR": "Brazil", "BRAZIL": "Brazil", "BRASIL": "Brazil",
    "SE": "Sweden", "SWEDEN": "Sweden",
    "PL": "Poland", "POLAND": "Poland",
    "MX": "Mexico", "MEXICO": "Mexico", "MÉXICO": "Mexico",
}
UNKNOWN = "Unknown"


def clean(col: Column | str) -> Column:
    """Strip white space from both ends; an empty result becomes NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.btrim(c, F.lit(WHITESPACE)), F.lit(""))


def code(col: Column | str) -> Column:
    """A code value as compared against a mapping: cleaned and upper-cased."""
    return F.upper(clean(col))


def label(col: Column | str, mapping: Mapping[str, str], default: str | None = UNKNOWN) -> Column:
    """Map a code to its standard label; unmapped and NULL codes get ``default``.

    The mapping is a literal map, folded into the plan as a constant.
    """
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    found = F.try_element_at(lookup, code(col))
    return found if default is None else F.coalesce(found, F.lit(default))


def country_label(col: Column | str) -> Column:
    """Standard country name; unmapped values keep their cleaned text, NULL is Unknown."""
    lookup = F.create_map(*[F.lit(x) for kv in COUNTRY_LABELS.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, code(col)), clean(col), F.lit(UNKNOWN))


def has_edge_space(col: Column | str) -> Column:
    """True when the text has white space at either end."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE)) != c
