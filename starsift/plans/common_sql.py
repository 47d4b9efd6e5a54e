"""DuckDB SQL fragments shared by the ``_sql`` modules."""


def lower(text: str) -> str:
    """Build a Unicode-aware lowercase expression.

    DuckDB's built-in maps one character at a time, which mishandles İ and final Σ.
    """
    dotted_i_expr = f"replace({text}, chr(304), 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted_i_expr}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def tokens(text: str) -> str:
    """Build an expression that extracts a list of lowercase tokens from ``text``."""
    return f"""regexp_extract_all({lower(text)}, '[.,!?;"]|[#@]?[a-z0-9_-]+(?:''[a-z]{{1,3}})?')"""


def words(text: str) -> str:
    """Build an expression that splits ``text`` on whitespace into lowercase words."""
    return rf"regexp_extract_all({lower(text)}, '[^\t-\r\x1c-\x1f\x{{85}}\pZ]+')"


def key_hash(key: str) -> str:
    """Build the sampling hash expression for ``key`` with the default seed."""
    return f"('0x' || substr(md5('42:' || {key}), 1, 15))::BIGINT"


def round2(value: str) -> str:
    """Build an expression that rounds to 9 decimals, then to 2 using half-even rounding."""
    return f"(round_even(round(({value}) * 100, 7), 0) / 100 + 0.0)"


def pearson(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate that is null if either variable is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def simple_fit(correlations: str) -> str:
    """Add ``beta, df, r_squared, tolerance`` to a relation with ``n`` and ``r_xy``."""
    return f"""(
        SELECT *, r_xy AS beta, n - 2 AS df, r_xy * r_xy AS r_squared, 1.0::DOUBLE AS tolerance
        FROM {correlations}
    )"""


def controlled_fit(correlations: str) -> str:
    """Add the ``simple_fit`` columns, controlling for a covariate using ``r_xz`` and ``r_yz``."""
    return f"""(
        SELECT *, CASE WHEN r_xz * r_xz <= 1 - 1e-9 THEN 1 - r_xz * r_xz END AS tolerance,
               (r_xy - r_xz * r_yz) / tolerance AS beta, n - 3 AS df,
               beta * r_xy + (r_yz - r_xz * r_xy) / tolerance * r_yz AS r_squared
        FROM {correlations}
    )"""


def t_test(fits: str) -> str:
    """Add ``t`` and ``p``. The tail of the t density is integrated by exp-sinh quadrature."""

    def build_tail_integral(lower_bound: str) -> str:
        node = "exp(pi() / 2 * sinh(s / 64))"
        density = f"pow(1 + pow({lower_bound} + {node}, 2) / df, -(df + 1) / 2)"
        return (
            f"list_sum([{density} * {node} * cosh(s / 64) FOR s IN range(-256, 257)])"
        )

    return f"""(
        SELECT *, CASE WHEN t IS NOT NULL THEN {build_tail_integral("abs(t)")} / {build_tail_integral("0")}
                       WHEN beta IS NOT NULL AND df >= 1 THEN 0 END AS p
        FROM (
            SELECT *, CASE WHEN df >= 1 AND r_squared <= 1 - 1e-9
                           THEN beta * sqrt(df * tolerance / (1 - r_squared)) END AS t
            FROM {fits}
        )
    )"""


P_CORRECTED = (
    "CASE WHEN p IS NOT NULL THEN least(p * count(p) OVER (), 1) END AS p_corrected"
)
