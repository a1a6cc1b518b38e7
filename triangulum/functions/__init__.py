"""Column expressions shared by the readers and operators."""

from triangulum.functions.tokens import (
    ID_PATTERN,
    TOKEN_PATTERN,
    fail_if,
    id_value,
    is_id,
    tokens,
)

__all__ = ["ID_PATTERN", "TOKEN_PATTERN", "fail_if", "id_value", "is_id", "tokens"]
