"""Canonical listing values and the rules that map raw text to them."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

SALE = "venta"
RENT = "alquiler"
OPERATIONS = (RENT, SALE)

# Substrings that identify a currency in its lowercased name.
PESO_MARKERS = ("pesos", "ars")
DOLLAR_MARKERS = ("dolares", "us")

CAPITAL = "capital federal"
PROVINCE = "Buenos Aires"
COUNTRY = "Argentina"

# Sentinel values for missing listing attributes.
UNKNOWN_ZONE = "no especifica"
UNSPECIFIED = "No Especificado"
UNKNOWN_AGE = 999
NO_STREET = "sin calle"

# Patterns for each district and region, in match order; % is a wildcard, as in SQL LIKE.
ZONE_PATTERNS = {
    "partido": {
        CAPITAL: ("%capital%", "%caba%"),
        "vicente lopez": ("%vicente%lopez%",),
        "san isidro": ("%san%isidro%",),
        "san fernando": ("%san%fernando%",),
        "tigre": ("%tigre%",),
        "general san martin": ("%san%martin%",),
        "san miguel": ("%san%miguel%",),
        "malvinas argentinas": ("%malvinas%",),
        "escobar": ("%escobar%",),
        "pilar": ("%pilar%",),
        "jose c paz": ("%jose%c%paz%",),
        "moron": ("%moron%", "%castelar%"),
        "tres de febrero": ("%tres%febrero%", "%caseros%"),
        "hurlingham": ("%hurlingham%",),
        "ituzaingo": ("%ituzaingo%",),
        "la matanza": ("%matanza%",),
        "merlo": ("%merlo%",),
        "moreno": ("%moreno%",),
        "general rodriguez": ("%general%rodriguez%",),
        "marcos paz": ("%marcos%paz%",),
        "lujan": ("%lujan%",),
        "avellaneda": ("%avellaneda%",),
        "lanus": ("%lanus%",),
        "lomas de zamora": ("%lomas%zamora%",),
        "quilmes": ("%quilmes%",),
        "almirante brown": ("%almirante%brown%",),
        "esteban echeverria": ("%esteban%echeverria%",),
        "ezeiza": ("%ezeiza%",),
        "berazategui": ("%berazategui%",),
        "florencio varela": ("%florencio%varela%",),
        "la plata": ("%la%plata%",),
        "berisso": ("%berisso%",),
        "ensenada": ("%ensenada%",),
        "san vicente": ("%san%vicente%",),
        "presidente peron": ("%presidente%peron%",),
        "canuelas": ("%canuelas%",),
    },
    "region": {
        CAPITAL: ("%capital%", "%caba%"),
        "gba zona norte": ("%norte%",),
        "gba zona oeste": ("%oeste%",),
        "gba zona sur": ("%sur%",),
    },
}

# Lowercase synonyms for each property condition label.
CONDITION_SPELLINGS = {
    "Excelente": ("excelente", "impecable", "premium", "perfecto"),
    "Muy Bueno": ("muy bueno", "muy_bueno", "muy buen estado"),
    "Bueno": ("bueno", "estandar", "habitable"),
    "A Refaccionar": ("a_refaccionar", "a refaccionar", "a_reciclar", "reciclado"),
    "A Estrenar": ("a_estrenar", "a estrenar", "nuevo"),
}


class ZoneRule(NamedTuple):
    """Maps zone text matching ``zone_pattern`` to ``zone_label``; ``%`` matches any substring."""

    match_order: int
    target_column: str
    zone_pattern: str
    zone_label: str


def rules_for(zone_rules: Iterable[ZoneRule], target_column: str) -> list[ZoneRule]:
    """Return the rules for ``target_column`` (``partido`` or ``region``), in match order."""
    return sorted(rule for rule in zone_rules if rule.target_column == target_column)


def _built_in_zones() -> tuple[ZoneRule, ...]:
    entries = [
        (target, pattern, label)
        for target, patterns_by_label in ZONE_PATTERNS.items()
        for label, patterns in patterns_by_label.items()
        for pattern in patterns
    ]
    return tuple(
        ZoneRule(order, *entry) for order, entry in enumerate(entries, start=1)
    )


def _built_in_conditions() -> dict[str, str]:
    return {
        spelling: label
        for label, spellings in CONDITION_SPELLINGS.items()
        for spelling in spellings
    }


@dataclass(frozen=True)
class CleaningRules:
    """Zone rules and property condition synonyms; the defaults cover Greater Buenos Aires."""

    zones: tuple[ZoneRule, ...] = field(default_factory=_built_in_zones)
    conditions: Mapping[str, str] = field(default_factory=_built_in_conditions)
