"""SQL expressions for normalizing carrier-supplied codes and identifiers."""

from bordereau.functions.sql import literal, one_of

# Placeholders for missing values in carrier exports.
NULL_TOKEN = "NULL"
MISSING_STATE_TOKENS = ("", "NAN", "NONE", "NULL")


def without_null_token(text: str) -> str:
    """Replace an exact match of ``NULL_TOKEN`` with null."""
    return f"nullif({text}, {literal(NULL_TOKEN)})"


def normalize_code(text: str) -> str:
    """Trim surrounding spaces and convert to uppercase."""
    return f"upper(trim({text}))"


def state_code(text: str) -> str:
    """Normalize a state code, mapping missing-value placeholders to null."""
    state = normalize_code(text)
    return f"if({one_of(state, MISSING_STATE_TOKENS)}, NULL, {state})"


def five_character_code(value: str) -> str:
    """Left-pad a ZIP or class code with zeros to five characters, truncating longer codes."""
    return f"lpad(CAST({value} AS STRING), 5, '0')"


def leading_digits(text: str) -> str:
    """Extract the leading digits, ignoring leading spaces, or return null if there are none."""
    return f"nullif(regexp_extract({text}, '^ *([0-9]+)'), '')"


def line_code(value: str) -> str:
    """Remove the decimal point from an annual statement line so that 17.1 matches '171'."""
    return f"replace(CAST({value} AS STRING), '.', '')"


def territory(zip_code: str) -> str:
    """Return the rating territory, which is the three-digit ZIP prefix."""
    return f"substring({zip_code}, 1, 3)"
