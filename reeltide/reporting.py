"""Job progress reporting. Messages go to stderr so that stdout is reserved for results."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame


def preview(df: DataFrame, num_rows: int) -> str:
    """Format the first `num_rows` rows as a text table without truncating values."""
    table = [df.columns] + [[str(cell) for cell in row] for row in df.take(num_rows)]
    widths = [max(map(len, column)) for column in zip(*table)]
    return "\n".join(" | ".join(map(str.ljust, row, widths)).rstrip() for row in table)


def report(message: str, df: DataFrame | None = None, num_rows: int = 20) -> None:
    """Print a progress message, followed by a preview of `df` if given."""
    lines = [message] if df is None else [message, preview(df, num_rows)]
    print(*lines, sep="\n", file=sys.stderr, flush=True)
