"""Concentration units and their conversion as column expressions.

1 pc = 1 % = 10^4 ppm = 10^7 ppb, and g/t equals ppm. Factors are integer literals; going down in size
divides by an integer instead of multiplying by a fraction, so results match exact decimal arithmetic.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size of one unit of each concentration unit, counted in ppb.
PPB_PER_UNIT = {"ppb": 1, "ppm": 1000, "g/t": 1000, "pc": 10_000_000, "%": 10_000_000}
CONCENTRATION_UNITS = tuple(PPB_PER_UNIT)
# Every unit a delivered reading may carry.
KNOWN_UNITS = ("ppb", "ppm", "%", "pc", "g/t", "kg")

# Chemical element symbols, hydrogen to oganesson, in atomic-number order.
ELEMENT_SYMBOLS = (
    "H He Li Be B C N O F Ne Na Mg Al Si P S Cl Ar K Ca Sc Ti V Cr Mn Fe Co Ni Cu Zn Ga Ge As Se Br Kr "
    "Rb Sr Y Zr Nb Mo Tc Ru Rh Pd Ag Cd In Sn Sb Te I Xe Cs Ba La Ce Pr Nd Pm Sm Eu Gd Tb Dy Ho Er Tm "
    "Yb Lu Hf Ta W Re Os Ir Pt Au Hg Tl Pb Bi Po At Rn Fr Ra Ac Th Pa U Np Pu Am Cm Bk Cf Es Fm Md No Lr "
    "Rf Db Sg Bh Hs Mt Ds Rg Cn Nh Fl Mc Lv Ts Og"
).split()


def canonical_unit(unit: str) -> str:
    """``%`` and ``pc`` are the same unit; the canonical name is ``pc``."""
    return "pc" if unit == "%" else unit


def factor(from_unit: str, to_unit: str) -> tuple[int, bool] | None:
    """``(k, multiply)`` to go from one concentration unit to another, or None if either is not one."""
    a, b = PPB_PER_UNIT.get(from_unit), PPB_PER_UNIT.get(to_unit)
    if a is None or b is None:
        return None
    if a >= b:
        return a // b, True
    return b // a, False


def convert_literal(c: Column, from_unit: str, to_unit: str) -> Column:
    """``c`` converted between two known units (wide form: the unit is part of the column name)."""
    f = factor(from_unit, to_unit)
    if f is None or f[0] == 1:
        return c
    k, multiply = f
    return c * F.lit(k) if multiply else c / F.lit(k)


def convert_column(value: Column, unit: Column, to_unit: str) -> Column:
    """``value`` whose unit is the column ``unit``, in ``to_unit``; null for a unit that is no concentration."""
    target = PPB_PER_UNIT[to_unit]
    out = F.lit(None).cast("double")
    branches = None
    for name, size in PPB_PER_UNIT.items():
        if size >= target:
            expr = value * F.lit(size // target)
        else:
            expr = value / F.lit(target // size)
        branches = F.when(unit == name, expr) if branches is None else branches.when(unit == name, expr)
    return branches.otherwise(out)


SUFFIX = re.compile(r"^(?P<base>.+)_(?P<unit>[^_]+)$")


def split_suffix(name: str) -> tuple[str, str] | None:
    """``('Fe', 'pc')`` for ``'Fe_pc'``: the part before and after the last underscore."""
    m = SUFFIX.match(name)
    return (m.group("base"), m.group("unit")) if m else None


def rename_unit(name: str, unit: str, append: bool = False) -> str:
    """Name carrying the new unit: the last ``_`` token replaced, or ``_unit`` added when there is none.

    With ``append`` the unit is added to the name with no separator.
    """
    if append:
        return f"{name}{unit}"
    parts = split_suffix(name)
    return f"{parts[0]}_{unit}" if parts else f"{name}_{unit}"
