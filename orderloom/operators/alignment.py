"""Aligning two short sequences of unequal length by what their members hold."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

T = TypeVar("T")


def align(left: list[T], right: list[T], differences: Callable[[T, T], int]) -> Iterator[tuple[int | None, int | None, int | None]]:
    """Yield (place in left, place in right, differences) so that the whole shorter side has partners.

    No pairs cross and the sum of differences is the least possible. Among equally
    good ways, the first member left without a partner comes as late as possible,
    then the second, and so on. A member without a partner has None for the rest.

    Only places that the surplus allows are compared, so the work is the shorter
    length times the surplus.
    """
    turned = len(left) < len(right)
    long, short = (right, left) if turned else (left, right)
    surplus = len(long) - len(short)
    # cost[j][k]: the least sum from short[j] on when k members of the longer side have been passed over.
    pairs = [[differences(long[j + k], own) for k in range(surplus + 1)] for j, own in enumerate(short)]
    cost = [[0] * (surplus + 1) for _ in range(len(short) + 1)]
    for j in range(len(short) - 1, -1, -1):
        for k in range(surplus, -1, -1):
            here = pairs[j][k] + cost[j + 1][k]
            cost[j][k] = here if k == surplus else min(here, cost[j][k + 1])
    k = 0
    for i in range(len(long)):
        j = i - k
        if j < len(short) and pairs[j][k] + cost[j + 1][k] == cost[j][k]:
            yield (j, i, pairs[j][k]) if turned else (i, j, pairs[j][k])
        else:
            k += 1
            yield (None, i, None) if turned else (i, None, None)
