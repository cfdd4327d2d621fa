"""Argument validators that fail fast, before any Spark job starts."""

from collections.abc import Iterable
from numbers import Integral


def require_positive(**values: object) -> None:
    """Raise ``ValueError`` unless every keyword argument is an integer of at least 1."""
    for name, value in values.items():
        if isinstance(value, bool) or not isinstance(value, Integral) or value < 1:
            raise ValueError(f"{name} must be an integer of at least 1, got {value!r}")


def normalize_positive_ints(name: str, values: int | Iterable[int]) -> list[int]:
    """Validate one or more positive integers and return them as a sorted, deduplicated list."""
    value_list = list(values) if isinstance(values, Iterable) else [values]
    if not value_list:
        raise ValueError(f"{name} needs at least one value")
    for value in value_list:
        require_positive(**{name: value})
    return sorted({int(value) for value in value_list})


def require_path(**paths: object) -> None:
    """Raise ``ValueError`` unless every keyword argument is a non-empty string."""
    for name, path in paths.items():
        if not isinstance(path, str) or not path:
            raise ValueError(f"{name} must be a path, got {path!r}")


def require_distinct_columns(left: Iterable[str], right: Iterable[str]) -> None:
    """Raise ``ValueError`` if a join would produce duplicate column names (case-insensitive)."""
    if duplicates := sorted(
        {name.lower() for name in left} & {name.lower() for name in right}
    ):
        raise ValueError(
            f"both tables have {', '.join(duplicates)}; rename on one side all but the keys"
        )
