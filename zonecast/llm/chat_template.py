"""Chat template with role markers and reversible escaping to prevent control string injection."""

from __future__ import annotations

import re

BEGIN = "<s>"
# Opening and closing markers for each role. For any other role, the opening marker includes the role name.
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
ROLE = "[ROLE]"
TEXT = "[TEXT]"
END_OF_TEXT = "[/TEXT]"
CONTROL_STRINGS = (
    BEGIN,
    *(marker for pair in MARKERS.values() for marker in pair),
    ROLE,
    TEXT,
    END_OF_TEXT,
)

_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_OPENER = {opener: role for role, (opener, _) in MARKERS.items()}


def escape(text: str) -> str:
    """Double each backslash and insert a backslash after the first character of each control string."""
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def render(role: str, text: str) -> tuple[str, str, str]:
    """Return the opening marker, escaped text and closing marker for a turn."""
    opener, closer = MARKERS.get(role) or (f"{ROLE}{escape(role)}{TEXT}", END_OF_TEXT)
    return opener, escape(text), closer


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted window into one ``(role, text)`` pair per turn."""
    _, *parts = _CONTROL_PATTERN.split(formatted)
    turns, custom_role = [], ""
    for marker, content in zip(parts[0::2], parts[1::2], strict=True):
        if marker == ROLE:
            custom_role = unescape(content)
        elif marker == TEXT or marker in _ROLE_BY_OPENER:
            turns.append((_ROLE_BY_OPENER.get(marker, custom_role), unescape(content)))
    return turns
