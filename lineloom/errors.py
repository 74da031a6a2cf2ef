"""Job exceptions and settings validation helpers."""


class LineageError(Exception):
    """Base class for all job errors."""


class SettingsError(LineageError):
    """A required setting is missing or invalid."""


class ValidationError(LineageError):
    """Edges or edge files do not conform to the edge schema."""


class ConcurrentWriteError(LineageError):
    """Another run changed a table while this one was writing to it."""


class ExtractError(LineageError):
    """Extracting edges from a database failed; ``kind`` is ``validation`` or ``query``."""

    def __init__(self, kind: str, detail: str):
        super().__init__(f"extract failed ({kind}): {detail}")
        self.kind = kind


def require_settings(**settings: str | None) -> None:
    """Raise a single ``SettingsError`` listing any missing or blank settings."""
    missing = [
        name for name, value in settings.items() if not (value and value.strip())
    ]
    if missing:
        raise SettingsError(f"missing required settings: {', '.join(missing)}")


def require_positive(**settings: float) -> None:
    """Raise a single ``SettingsError`` listing any zero or negative settings."""
    invalid = [name for name, value in settings.items() if value <= 0]
    if invalid:
        raise SettingsError(f"these settings must be positive: {', '.join(invalid)}")
