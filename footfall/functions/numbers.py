"""SQL expressions for rates, rounding and number formatting."""

from __future__ import annotations


def is_finite(value: str) -> str:
    """Check that ``value`` is neither NaN nor infinite."""
    return f"(abs({value}) < double('Infinity'))"


def round_half_up(value: str, places: int) -> str:
    """Round to match the published records, using ``floor(x * 10^places + 0.5)`` on doubles.

    Spark's ``round`` uses the decimal representation and can differ: for 522 / 3600 it gives 0.15
    where this gives 0.14.
    """
    scale = f"{10**places}d"
    return f"(floor(({value}) * {scale} + 0.5d) / {scale})"


def per_second(count: str, seconds: int | str) -> str:
    """Compute the per-second rate over the full window duration, rounded to two decimals."""
    return round_half_up(f"{count} / double({seconds})", 2)


def conversion_pct(purchases: str = "purchases", cart_adds: str = "cart_adds") -> str:
    """Compute purchases per 100 cart adds, to one decimal. Uncapped; 0 with no cart adds."""
    return round_half_up(
        f"coalesce(try_divide(100d * {purchases}, {cart_adds}), 0d)", 1
    )


def within_bounds(value: str, lower: str, upper: str) -> str:
    """Check that ``lower <= value <= upper``, treating a null or NaN bound as unbounded."""
    return (
        f"(coalesce({value} >= nanvl({lower}, NULL), true) "
        f"AND coalesce({value} <= nanvl({upper}, NULL), true))"
    )


def format_ratio(numerator: str, denominator: str, places: int) -> str:
    """Format the exact ratio of two counts, rounded half up to ``places`` decimals.

    Integer arithmetic avoids floating-point error on ties. A zero denominator formats as zero.
    """
    scale = 10**places
    scaled_ratio = (
        f"coalesce((2 * {scale} * ({numerator}) + ({denominator})) "
        f"div nullif(2 * ({denominator}), 0), 0)"
    )
    return f"concat({scaled_ratio} div {scale}, '.', lpad({scaled_ratio} % {scale}, {places}, '0'))"


def format_shortest_double(value: str) -> str:
    """Format a double as its shortest round-trip string: ``12.0``, ``640.25``, ``1.0E7``.

    Before Java 19, a plain cast emits extra digits for some values in scientific notation, such
    as ``1.9999999999999998E23``, so search for the lowest precision that round-trips in that case.
    """
    default_text = f"cast({value} AS string)"
    candidates = (
        f"transform(sequence(1, 16), n -> format_string(concat('%.', n, 'E'), {value}))"
    )
    shortest = f"filter({candidates}, spelling -> double(spelling) = {value})[0]"
    normalized = f"regexp_replace({shortest}, 'E[+]?(-?)0*', 'E$1')"
    return f"if(contains({default_text}, 'E'), {normalized}, {default_text})"


def format_plain_double(value: str) -> str:
    """Format a double like ``12`` or ``6.3``, with an exponent only at extreme magnitudes."""
    integer_text = f"cast(try_cast({value} AS decimal(21, 0)) AS string)"
    decimal_text = (
        f"trim(TRAILING '0' FROM cast(try_cast({value} AS decimal(38, 22)) AS string))"
    )
    return (
        f"coalesce(CASE WHEN {value} = rint({value}) THEN {integer_text} "
        f"WHEN abs({value}) >= 1e-6d THEN {decimal_text} END, cast({value} AS string))"
    )
