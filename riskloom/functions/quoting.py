"""Put names and values into SQL text safely."""

import re

_PLAIN_TEXT_PATTERN = re.compile(r"[A-Za-z0-9_ *,.:-]*")


def identifier(name: str) -> str:
    """A column name, quoted so that spaces, dots and keywords lose their meaning."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """A string constant. Unusual text is spelled in hex, which no escape rule or SQL variable can alter."""
    if _PLAIN_TEXT_PATTERN.fullmatch(text):
        return f"'{text}'"
    return f"CAST(X'{text.encode().hex()}' AS STRING)"
