"""Rules for converting data logger headers to standard column names."""

from millwright.functions.sql import literal

# Character replacements applied after lowercasing a header.
SYMBOL_REPLACEMENTS = {" ": "_", "(": "", ")": "", "°": "", "%": "pct", "²": "2"}

# Maps normalized names to their canonical spelling. Applied after symbol replacement.
CANONICAL_NAMES = {
    "vibration_m/s2": "vibration_ms2",
    "repair_time_hrs": "repair_time_hours",
    "maintenance_costs_usd": "maintenance_cost_usd",
}


def normalized_name(header: str) -> str:
    """Lowercase a header and replace its spaces and unit symbols."""
    return header.lower().translate(str.maketrans(SYMBOL_REPLACEMENTS))


def canonical_name(name: str) -> str:
    """Return the canonical spelling of a normalized name."""
    return CANONICAL_NAMES.get(name, name)


def standard_name(header: str) -> str:
    """Return the Silver column name for a header. The mapping is idempotent."""
    return canonical_name(normalized_name(header))


def standard_name_expr(header: str) -> str:
    """Build the SQL equivalent of ``standard_name``, for headers stored as column values."""
    name = f"lower({header})"
    for symbol, replacement in SYMBOL_REPLACEMENTS.items():
        name = f"replace({name}, {literal(symbol)}, {literal(replacement)})"
    map_entries = ", ".join(
        f"{literal(old)}, {literal(new)}" for old, new in CANONICAL_NAMES.items()
    )
    return f"coalesce(try_element_at(map({map_entries}), {name}), {name})"


def normalize_label(label: str) -> str:
    """Lowercase a label and trim tabs and spaces, including no-break and ideographic spaces."""
    return f"lower(btrim({label}, ' \t\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}'))"
