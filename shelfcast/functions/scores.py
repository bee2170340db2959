"""SQL expressions that convert model scores, which estimate ``ln(1 + sales)``, to unit sales and summary values."""

from shelfcast.functions.history import total


def score_to_units(score: str) -> str:
    """Return SQL that converts a log-scale score to units, clipped at 0. Nulls propagate."""
    return f"if({score} < 0, 0D, expm1({score}))"


def local_score(scores: str = "scores") -> str:
    """Return SQL for the mean of ``scores`` excluding the first (the global model's), or null if none remain."""
    return f"try_divide({total(f'slice({scores}, 2, size({scores}))', '0D')}, size({scores}) - 1)"


def blend(
    local_weight: float | str,
    global_expr: str = "global_score",
    local_expr: str = "local_score",
) -> str:
    """Return SQL that blends two log-scale scores into units, using only the global score if the local one is null."""
    weight = f"double({local_weight})"
    return score_to_units(
        f"coalesce({weight} * {local_expr} + (1 - {weight}) * {global_expr}, {global_expr})"
    )


def whole_units(forecast: str) -> str:
    """Return SQL that rounds a forecast to a non-negative integer, using half-even rounding."""
    return f"int(if({forecast} < 0, 0D, rint({forecast})))"


def daily_average(units: str, days: int | str) -> str:
    """Return SQL for ``units / days`` to one decimal place. Decimal division keeps half-even rounding exact."""
    return f"double(bround(cast({units} AS decimal(20, 0)) / cast({days} AS decimal(10, 0)), 1))"
