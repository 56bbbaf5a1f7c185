"""Column-expression helpers: vector maths, natural sort keys, parsing.

Everything here builds JVM-side Spark expressions, so the work stays inside
whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eEdD][+-]?[0-9]+)?$"


def as_long(text: Column) -> Column:
    """Parse a base-10 integer; null when the text is not one (or overflows)."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("long"))


def as_double(text: Column) -> Column:
    """Parse a decimal number (Fortran ``D`` exponents allowed); else null."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_PATTERN), F.regexp_replace(t, "[dD]", "E").try_cast("double"))


def natural_key(name: Column) -> Column:
    """Sort key that orders names as runs of digits and non-digits.

    Digit runs compare by numeric value, whatever their length (``prod2``
    before ``prod10``, and ``md0002`` counts as 2): each becomes its number of
    digits after leading zeros, then the digits.  Both parts sort as text, as
    the number of digits is written with its own length in front.
    """
    tokens = F.regexp_extract_all(name, F.lit(r"([0-9]+|[^0-9]+)"), 1)

    def key(token: Column) -> Column:
        digits = F.regexp_replace(token, "^0+", "")
        length = F.length(digits).cast("string")
        return F.when(token.rlike("^[0-9]"), F.concat(F.lit("0"), F.length(length).cast("string"), length, F.lit(":"), digits)).otherwise(token)

    return F.transform(tokens, key)


# ---------------------------------------------------------------- vectors
def vsub(a: tuple, b: tuple) -> tuple:
    return tuple(x - y for x, y in zip(a, b))


def vdot(a: tuple, b: tuple) -> Column:
    return a[0] * b[0] + a[1] * b[1] + a[2] * b[2]


def vcross(a: tuple, b: tuple) -> tuple:
    return (
        a[1] * b[2] - a[2] * b[1],
        a[2] * b[0] - a[0] * b[2],
        a[0] * b[1] - a[1] * b[0],
    )


def vnorm(a: tuple) -> Column:
    return F.sqrt(vdot(a, a))


def point(prefix: str) -> tuple:
    """The double-precision (x, y, z) columns ``<prefix>x`` etc."""
    return tuple(F.col(f"{prefix}{c}").cast("double") for c in "xyz")


def min_image(delta: Column, edge: Column) -> Column:
    """Reduce a coordinate difference by whole box edges into [-edge/2, edge/2]."""
    return delta - edge * F.round(delta / edge)


def distance_expr(p1: tuple, p2: tuple) -> Column:
    return vnorm(vsub(p2, p1))


def angle_deg_expr(p1: tuple, p2: tuple, p3: tuple) -> Column:
    """Angle at p2 between p1 and p3 in degrees, null for a zero-length arm."""
    u = vsub(p1, p2)
    v = vsub(p3, p2)
    ang = F.degrees(F.atan2(vnorm(vcross(u, v)), vdot(u, v)))
    return F.when((vnorm(u) > 0) & (vnorm(v) > 0), ang)


def dihedral_deg_expr(p1: tuple, p2: tuple, p3: tuple, p4: tuple) -> Column:
    """Signed torsion p1-p2-p3-p4 in degrees in (-180, 180]; null if degenerate."""
    b1 = vsub(p2, p1)
    b2 = vsub(p3, p2)
    b3 = vsub(p4, p3)
    n1 = vcross(b1, b2)
    n2 = vcross(b2, b3)
    y = vnorm(b2) * vdot(b1, n2)
    x = vdot(n1, n2)
    deg = F.degrees(F.atan2(y, x))
    # atan2 gives -180 for a negative-zero numerator; fold it onto +180.
    deg = F.when(deg <= -180.0, deg + 360.0).otherwise(deg)
    return F.when((vnorm(n1) > 0) & (vnorm(n2) > 0), deg)
