"""Quoting for column names from user-supplied files."""


def quoted(name: str) -> str:
    """Quote an identifier so Spark treats dots and backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"
