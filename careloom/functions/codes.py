"""Column expressions for clinical codes."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefixes of diagnosis, drug and lab event codes.
DOMAINS = ("DIAG", "DRUG", "LAB")


def event_domain(code: Column) -> Column:
    """Return the domain matching the code's prefix (case-sensitive), or null if none matches."""
    return F.coalesce(*(F.when(code.startswith(domain), domain) for domain in DOMAINS))


def icd9_category(code: Column) -> Column:
    """Return an undotted ICD-9 code's category: four characters for E codes, otherwise three."""
    return F.when(code.startswith("E"), F.substring(code, 1, 4)).otherwise(
        F.substring(code, 1, 3)
    )


def matches_codes(
    code: Column, codes: Collection[str], prefixes: Collection[str] = ()
) -> Column:
    """Return whether the code is in ``codes`` or starts with one of ``prefixes``; never null."""
    is_match = code.isin(sorted(codes))
    for prefix in prefixes:
        is_match |= code.startswith(prefix)
    return code.isNotNull() & is_match
