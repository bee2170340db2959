"""Single-pass JSON object validation and field extraction, without recursion so that nesting depth is unlimited."""

import re

_TOKEN_PATTERN = re.compile(
    r"""(?P<text>"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
    | (?P<plain>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)
    | [^ \t\n\r]""",
    re.VERBOSE,
)
_CLOSING_BRACKETS = {"{": "}", "[": "]"}
_VALUE_TOKENS = ("text", "plain", *_CLOSING_BRACKETS)


def parse_top_level_fields(body: str) -> list[tuple[str, str]] | None:
    """Return raw (key, value) pairs, with ``[]`` for nested values, or None unless ``body`` is one valid object."""
    fields, stack, expected = [], [], ("{",)
    for token in _TOKEN_PATTERN.finditer(body):
        kind = (
            "name"
            if token.lastgroup == "text" and "name" in expected
            else token.lastgroup or token[0]
        )
        if kind not in expected:
            return None
        if len(stack) == 1 and kind in ("name", *_VALUE_TOKENS):
            fields.append("[]" if kind in _CLOSING_BRACKETS else token[0])
        if kind in _CLOSING_BRACKETS:
            stack.append(_CLOSING_BRACKETS[kind])
            expected = ("name", "}") if kind == "{" else (*_VALUE_TOKENS, "]")
        elif kind == "name":
            expected = (":",)
        elif kind in (":", ","):
            expected = ("name",) if (kind, stack[-1]) == (",", "}") else _VALUE_TOKENS
        else:
            if kind == stack[-1]:
                stack.pop()
            expected = (",", stack[-1]) if stack else ()
    return None if expected else list(zip(fields[::2], fields[1::2]))
