"""SQL identifier quoting."""


def quote_identifiers(*names: str) -> str:
    """Escape and backtick-quote the names as a comma-separated list of SQL identifiers."""
    return ", ".join(f"`{name.replace('`', '``')}`" for name in names)
