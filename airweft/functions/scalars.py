"""SQL literals, null handling, rounding and small expression builders."""

from collections.abc import Iterable


def double(value: float) -> str:
    """Format a finite Python number as a SQL double literal at full precision."""
    return f"({float(value)!r}D)"


def text(value: str | None) -> str:
    """Format a string as a SQL literal, escaping ``$`` to prevent variable substitution."""
    if value is None:
        return "CAST(NULL AS STRING)"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def identifier(name: str) -> str:
    """Quote a column name with backticks so that it is always parsed as an identifier."""
    return "`" + name.replace("`", "``") + "`"


def struct(**fields: object) -> str:
    """Build a named struct from the given field expressions."""
    pairs = (f"{text(name)}, {value}" for name, value in fields.items())
    return f"named_struct({', '.join(pairs)})"


def array(elements: Iterable[object]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(map(str, elements))})"


def bind(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def evaluate_once(value: str) -> str:
    """Wrap a costly expression in a one-row generator so filter pushdown cannot re-evaluate it."""
    return f"explode(array({value}))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def round_half_even(value: str, digits: int = 0) -> str:
    """Round the binary value: scale by a power of ten, round half to even and scale back.

    ``bround`` instead rounds the shortest decimal representation of a double, so it differs from
    NumPy and most other tools on values near a tie.
    """
    scale = double(10**digits)
    return f"(rint(({value}) * {scale}) / {scale})"
