"""A registry of named transforms that can be chained from a configuration file."""

import importlib
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from loadwright.errors import ConfigurationError

Transform = Callable[[DataFrame], DataFrame]


class RegisteredTransform(NamedTuple):
    """A transform and its catalog metadata."""

    name: str
    category: str
    description: str
    transform: Transform


def table_meets_condition(df: DataFrame, condition: Column | str) -> bool:
    """Return whether ``df`` satisfies an aggregate condition such as ``count(*) >= 100``."""
    return bool(
        df.agg(expr(condition) if isinstance(condition, str) else condition).first()[0]
    )


def transform_if(
    df: DataFrame, condition: Column | str, transform: Transform
) -> DataFrame:
    """Apply ``transform`` if ``df`` satisfies ``condition``; otherwise return ``df`` unchanged."""
    return transform(df) if table_meets_condition(df, condition) else df


class TransformRegistry:
    """A registry for looking up transforms by name or category."""

    def __init__(self) -> None:
        self._registered: dict[str, RegisteredTransform] = {}

    def register(
        self,
        name: str,
        category: str = "general",
        description: str | None = None,
        override: bool = False,
    ) -> Callable[[Transform], Transform]:
        """Return a decorator that registers a transform. Duplicate names are rejected unless ``override`` is set."""

        def decorator(transform: Transform) -> Transform:
            if name in self._registered and not override:
                raise ConfigurationError(
                    f"a transform named {name!r} is already registered"
                )
            if not callable(transform):
                raise ConfigurationError(f"{name!r} is not callable")
            self._registered[name] = RegisteredTransform(
                name, category, description or transform.__doc__ or "", transform
            )
            return transform

        return decorator

    def get(self, name: str) -> Transform:
        """Look up a transform by name. A dotted path such as ``package.module.function`` is imported and cached."""
        module, _, attribute = name.rpartition(".")
        if name not in self._registered and module:
            try:
                self.register(name, "imported")(
                    getattr(importlib.import_module(module), attribute)
                )
            except (ImportError, AttributeError) as error:
                raise ConfigurationError(
                    f"cannot import the transform {name!r}"
                ) from error
        if name not in self._registered:
            raise ConfigurationError(
                f"unknown transform {name!r}; known are {sorted(self._registered)}"
            )
        return self._registered[name].transform

    def catalog(self, category: str | None = None) -> list[RegisteredTransform]:
        """List the registered transforms sorted by name, optionally filtered by ``category``."""
        return [
            entry
            for _, entry in sorted(self._registered.items())
            if category in (None, entry.category)
        ]

    def run_chain(
        self, df: DataFrame, steps: Sequence[Mapping[str, str]]
    ) -> tuple[DataFrame, list[str]]:
        """Apply ``steps`` in order and return the result and the names of the applied transforms.

        Each step has a ``name`` and an optional ``when`` condition, which is evaluated against the output of the
        preceding steps. All names are resolved before any data is read.
        """
        transforms = [self.get(step["name"]) for step in steps]
        applied_names = []
        for step, transform in zip(steps, transforms):
            if "when" not in step or table_meets_condition(df, step["when"]):
                df = transform(df)
                applied_names.append(step["name"])
        return df, applied_names
