"""Settings for long-running jobs: a TOML file that overrides the bundled ``defaults.toml``."""

import inspect
import tomllib
from functools import partial
from importlib import resources
from pathlib import Path
from pkgutil import resolve_name
from typing import Any

from askonce.service.client import Service

Settings = dict[str, dict[str, Any]]


def load_settings(path: str | None = None, **overrides: dict[str, Any]) -> Settings:
    """Load the defaults, then merge in the file and then keyword overrides, section by section.

    Unknown names and mismatched types raise ``ValueError``, so that a misspelt setting fails
    the job instead of being silently ignored.
    """
    settings = tomllib.loads(
        (resources.files("askonce") / "defaults.toml").read_text("utf-8")
    )
    file_settings = tomllib.loads(Path(path).read_text("utf-8")) if path else {}
    for section, values in [*file_settings.items(), *overrides.items()]:
        if section not in settings or not isinstance(values, dict):
            raise ValueError(f"unknown section [{section}]")
        for name, value in values.items():
            if name not in settings[section]:
                raise ValueError(f"unknown setting {section}.{name}")
            expected_type = type(settings[section][name])
            if not isinstance(value, expected_type):
                raise ValueError(
                    f"{section}.{name} must be of type {expected_type.__name__}"
                )
            settings[section][name] = value
    return settings


def build_service_from_settings(settings: Settings) -> Service:
    """Build a :class:`Service` from the ``[service]`` section."""
    section = settings["service"]
    client_factory = resolve_name(section["client"])
    # Fail fast on invalid options, rather than on the executors after the cache lookup has run.
    inspect.signature(client_factory).bind(**section["options"])
    return Service(
        connect=partial(client_factory, **section["options"]),
        batch_size=section["batch_size"],
        workers=section["workers"] or None,
        rate_limit=section["rate_limit"] or None,
        overload_retries=section["overload_retries"],
    )
