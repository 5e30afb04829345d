"""Small weighted finite-state transducers over symbols, and their composition."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class Transducer:
    """Rewrites a sequence of symbols one by one and multiplies weights.

    ``arcs`` maps (state, symbol) to (next state, output symbol, weight).  A symbol without an arc is
    passed on unchanged with weight 1, and the state becomes ``otherwise[state]`` (by default it stays).
    The first state is 0.
    """

    arcs: dict[tuple, tuple]
    otherwise: dict

    def step(self, state, symbol: str) -> tuple:
        return self.arcs.get((state, symbol)) or (self.otherwise.get(state, state), symbol, 1.0)

    def run(self, symbols: Iterable[str]) -> list[tuple[str, float]]:
        state, out = 0, []
        for symbol in symbols:
            state, symbol, weight = self.step(state, symbol)
            out.append((symbol, weight))
        return out


def compose(first: Transducer, second: Transducer, alphabet: Iterable[str]) -> Transducer:
    """One transducer that does what ``first`` and then ``second`` do, built from the reachable states."""
    alphabet = list(alphabet)
    numbers, queue, arcs = {(0, 0): 0}, [(0, 0)], {}
    while queue:
        pair = queue.pop()
        for symbol in alphabet:
            left, middle, weight = first.step(pair[0], symbol)
            right, output, more = second.step(pair[1], middle)
            target = (left, right)
            if target not in numbers:
                numbers[target] = len(numbers)
                queue.append(target)
            arcs[numbers[pair], symbol] = (numbers[target], output, weight * more)
    return Transducer(arcs, {})
