"""Rules that define the scope of lineage in a deployment."""

import tomllib
from dataclasses import dataclass
from pathlib import Path

from lineloom.errors import SettingsError


@dataclass(frozen=True)
class LineageRules:
    """Scope and deny rules. Patterns use the SQL ``LIKE`` wildcards ``%`` and ``_``.

    Attributes:
        databases: the production databases; declared targets and stages must belong to one.
        source_pattern: the pattern that an observed source's fully qualified name must match.
        storage_integration_pattern: matches declared sources that are credentials, not data.
        deny_patterns: labelled patterns for quoted, tracking and temporary objects. An access
            record is excluded if its fully qualified source or target name matches one.
    """

    databases: tuple[str, ...] = ("PRD_RAW", "PRD_INT", "PRD_PDT")
    source_pattern: str = "PRD_%"
    storage_integration_pattern: str = "%_SI_STO%"
    deny_patterns: tuple[tuple[str, str], ...] = (
        ("quoted", '%"%'),
        ("events", "%_EVENTS_%"),
        ("avsessions", "%_AVSESSIONS_%"),
        ("visits", "%_VISITS_%"),
        ("temp", "%TEMP_%"),
    )

    @classmethod
    def from_file(cls, path: str) -> "LineageRules":
        """Override defaults from a TOML file, in which ``deny_patterns`` is a table."""
        try:
            config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise SettingsError(f"cannot read the rules in {path}: {error}") from None
        overrides = {}
        for name, value in config.items():
            match name, value:
                case "databases", list():
                    overrides[name] = tuple(value)
                case "deny_patterns", dict():
                    overrides[name] = tuple(value.items())
                case "source_pattern" | "storage_integration_pattern", str():
                    overrides[name] = value
                case _:
                    raise SettingsError(
                        f"{name} in {path} is unknown or of the wrong type"
                    )
        return cls(**overrides)


DEFAULT_RULES = LineageRules()
