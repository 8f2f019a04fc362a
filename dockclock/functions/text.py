"""Helpers for SQL quoting and for cleaning fields from manually maintained text files."""


def quoted_name(name: str) -> str:
    """Escape and quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quoted_text(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\{") + "'"
    )


def sql_in_list(values) -> str:
    """Format strings as a parenthesized list of literals for an ``IN`` clause."""
    return "(" + ", ".join(map(quoted_text, values)) + ")"


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace, including carriage returns."""
    return rf"regexp_replace({text}, r'(?U)\A\s+|(?<!\s)\s+\z', '')"


def split_csv_field(line: str, index: int) -> str:
    """Split on every comma and return the field at zero-based ``index``, or null if missing."""
    return f"get(split({line}, ','), {index})"
