"""Column expressions shared by the operators; all run inside the JVM."""

from candor.functions.columns import (
    level_text,
    number_text,
    row_total,
    seeded_fraction,
    seeded_split,
    sigmoid,
)

__all__ = ["level_text", "number_text", "row_total", "seeded_fraction", "seeded_split", "sigmoid"]
